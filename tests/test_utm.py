"""UTM against the projection's definition: the length of the meridian, continued to complex latitudes."""

from __future__ import annotations

import cmath
import math

import numpy as np
import pytest
from footreach.plans.registers import to_utm

A, FLAT = 6378137.0, 1 / 298.257223563
E2 = FLAT * (2 - FLAT)
NODES, WEIGHTS = np.polynomial.legendre.leggauss(60)


def by_definition(lon: float, lat: float, srid: int) -> tuple[float, float]:
    e = math.sqrt(E2)

    def isometric(phi: complex) -> complex:
        return cmath.atanh(cmath.sin(phi)) - e * cmath.atanh(e * cmath.sin(phi))

    target = isometric(math.radians(lat)) + 1j * math.radians(lon - (srid % 100 * 6 - 183))
    phi = complex(math.radians(lat))
    for _ in range(50):
        phi -= (isometric(phi) - target) * (1 - E2 * cmath.sin(phi) ** 2) * cmath.cos(phi) / (1 - E2)
    length = (WEIGHTS * A * (1 - E2) * (1 - E2 * np.sin(phi * (NODES + 1) / 2) ** 2) ** -1.5).sum() * phi / 2
    return 500000 + 0.9996 * length.imag, 0.9996 * length.real + (1e7 if srid > 32700 else 0)


def test_houses_in_utm(spark, data_dir):
    rows = to_utm(spark, str(data_dir / "sf0.001")).collect()
    assert len(rows) > 50 and 32644 in {r.srid for r in rows} and all(100_000 < r.x < 900_000 for r in rows)

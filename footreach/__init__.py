"""footreach: walking distance from buildings to transit stops, as Spark jobs.

The library turns a map extract (nodes, ways, relations), a building register
and a stop register into per-building walking distances to the nearest stop.
Every step is a DataFrame -> DataFrame function:

* ``sources``    fixed-schema readers and writers for the input and output tables
* ``functions``  Column expressions: projection, great-circle length, polygons, tags
* ``operators``  map cleanup, the walking profile, spatial joins, graph building,
                 snapping, routing, stop clustering and router-log analysis
* ``plans``      end-to-end jobs that chain the operators
* ``streaming``  incremental maintenance of the per-building result from a log stream
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

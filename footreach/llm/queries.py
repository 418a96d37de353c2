"""Corpus jobs over one folder of tables: each applies an operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footreach.llm import (
    bpe,
    domain_score,
    exact_dedup,
    main_text,
    packing,
    quality,
    secret_scan,
    simhash,
    spelling,
    substring_dedup,
    url_filter,
    whitening,
)
from footreach.llm.tables import read, tokenizer_file

#: Tokenizer files by what they are used for.
BYTE_TOKENIZER, PACKING_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"

#: Domains and folders that are always allowed or blocked.
ADDRESS_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _of_kinds(*kinds: str):
    return lambda span: span["kind"].isin(*kinds)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: how many of the main kinds, and where."""
    found = secret_scan.find_secrets(read(spark, base_dir, "documents"))
    main = ("assign", "access", "hex")
    counts = [F.size(F.filter("spans", _of_kinds(kind))).cast("bigint").alias(f"n_{kind}") for kind in main]
    of_main = F.filter("spans", _of_kinds(*main))
    spans = secret_scan.spans_text
    return found.select("doc_id", *counts, F.sha2(spans(of_main), 256).alias("base_sha256"), spans(F.col("spans")).alias("spans"))


def domain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much closer each document is to the documents labelled good than to the corpus as a whole."""
    good = read(spark, base_dir, "labels").where("quality = 1")
    return domain_score.score_documents(read(spark, base_dir, "documents"), good)


def generated_hosts(pages: DataFrame, share: float = 0.5) -> DataFrame:
    """Hosts that mostly serve generated pages: at least ``share`` of their addresses carry a query string."""
    host, _ = url_filter.host_and_path(F.col("url"))
    queried = F.avg(F.contains("url", F.lit("?")).cast("int"))
    return pages.groupBy(host.alias("host")).agg(queried.alias("queried")).where(F.col("queried") >= share).select("host")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by rules for its address, else by a list of hosts with generated pages."""
    pages = read(spark, base_dir, "pages")
    rules = spark.createDataFrame(ADDRESS_RULES, "rule string, verdict string")
    return url_filter.judge_pages(pages, rules, generated_hosts(pages))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: the number of tokens, and digests of the ids and the text."""
    definition = tokenizer_file(BYTE_TOKENIZER)
    ids = read(spark, base_dir, "documents").select("doc_id", bpe.encoder(definition)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        bpe.id_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(bpe.decoder(definition)("ids"), 256).alias("decoded_sha256"),
    )


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    left = substring_dedup.remove_repeats(read(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    groups = simhash.near_duplicates(read(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.find_duplicates(read(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every document is worth keeping, with the counts that speak for it."""
    docs = read(spark, base_dir, "documents")
    return quality.judge_documents(docs, quality.train(docs, read(spark, base_dir, "labels")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, base_dir, "documents"), tokenizer_file(PACKING_TOKENIZER))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest components of all embeddings, scaled to variance one."""
    return whitening.whiten(read(spark, base_dir, "embeddings"), components=32)


#: One occurrence in so many loses a letter, so that the search for variants has known misspellings to find.
MISSPELT_ONE_IN = 199


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of the documents and the more frequent forms that they are variants of, with misspellings added."""
    docs = read(spark, base_dir, "documents")
    word = F.col("word")
    draw = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), word).cast("binary"))
    at = (draw % F.length(word)).cast("int")
    misspelt = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    words = docs.select("doc_id", F.explode(spelling.words_of(F.col("text"))).alias("word"))
    return spelling.group_variants(words.select(F.when(draw % MISSPELT_ONE_IN == 0, misspelt).otherwise(word).alias("word")))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page, without what belongs to the site."""
    made = main_text.extract_main_text(read(spark, base_dir, "pages"))
    return made.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

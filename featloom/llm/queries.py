"""Each operator applied to a whole table, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.labelled import held_out
from featloom.llm.licences import scan_licences
from featloom.llm.mixing import cyclic_weights, mix_sources
from featloom.llm.pieces import model_path, piece_ids, pieces_text
from featloom.llm.quality import GOOD_FROM, quality_score, train_quality
from featloom.llm.repeats import collapse_runs
from featloom.llm.secrets import ACCESS, ASSIGN, HEX, TAGGED, secret_spans, train_tagger
from featloom.llm.sharding import deal_to_shards
from featloom.llm.simhash import simhash_components
from featloom.llm.storage import hold_text_batches
from featloom.llm.token_links import link_tokens, read_vocabularies
from featloom.llm.toxicity import TOXIC_FROM, toxicity_score, train_toxicity
from featloom.llm.url_rules import ALLOW, BLOCK, SiteRule, judge_urls
from featloom.llm.vector_dedup import near_duplicate_vectors
from featloom.llm.vector_search import top_inner_products

SITE_RULES = (SiteRule("com/", ALLOW), SiteRule("example.com/en/", BLOCK), SiteRule("www.example.com/en/", ALLOW),
              SiteRule("net/es/", BLOCK), SiteRule("net/fr/", BLOCK))
# Pages that hold forms or files rather than text.
UNWANTED_PAGES = ("*/**login**", "*/**cart**", "*/**.zip", "*/**.exe")
LICENCE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    hold_text_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a factorization machine over hashed terms."""
    docs = _table(spark, data_dir, "documents")
    machine = train_toxicity(docs, _table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, by supervised subword embeddings."""
    docs = _table(spark, data_dir, "documents")
    model = train_quality(docs, _table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word-shingle SimHash fingerprints differ in two bits at most."""
    found = simhash_components(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the largest inner product for every fiftieth vector."""
    return top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    with open(model_path(), "rb") as file:
        model = file.read()
    encoded = _table(spark, data_dir, "documents").select("doc_id", piece_ids(F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", pieces_text(F.col("ids"), model).alias("decoded"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and the site rule that says so."""
    return judge_urls(_table(spark, data_dir, "pages"), SITE_RULES, UNWANTED_PAGES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of half as many words again as there are."""
    return mix_sources(_table(spark, data_dir, "documents"), cyclic_weights(MIX_WEIGHTS), MIX_SHARE)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and phrases in each document."""
    return scan_licences(_table(spark, data_dir, "documents"), LICENCE_PHRASES).drop("places")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of eight equal ones, its place there, and where a ninth shard would move it."""
    return deal_to_shards(_table(spark, data_dir, "documents"), [1.0] * 8)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document."""
    linked = link_tokens(_table(spark, data_dir, "documents"), read_vocabularies(), digest=True)
    return linked.withColumnRenamed("groups", "groups_sha256")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the longest of them, and digests of all and of the rest.

    The longest run is the first, with the smallest period, on ties; documents without runs have nulls there.
    """
    hold_text_batches(docs.sparkSession)
    found = docs.select("doc_id", collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.kept")
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")]))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                         F.sha2("kept", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "longest.start", (-F.col("longest.length")).alias("length"), "longest.period",
                    F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal numbers in each document, and what a trained tagger takes for secrets."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), train_tagger(docs)).alias("found"))
    patterns = F.filter("found", lambda s: s["kind"] != TAGGED)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, (ASSIGN, ACCESS, HEX)), F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))

"""Secrets in every version of every text, scanned once for each content.

A text is known by the SHA-256 of its bytes (its blob).  The ledger is a Parquet
table that tells, for each blob, which versions of which rules have scanned it
and where they hit.  A scan looks only at blobs and rule versions that the
ledger lacks, adds them, and joins what the ledger knows back to all rows with
that content.  The ledger holds places, never a secret itself.

All of this is DataFrame expressions: no Python runs on the executors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import text_of
from estatelens.session import work_folder


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Hits are the leftmost matches that don't overlap.  Those whose `group` (0 for
    the whole match) has fewer than `least` characters are dropped.  Raise
    `version` with any change, so that known texts are scanned again."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,30}-----)?"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{1,200}@"),
)

LEDGER_SCHEMA = (
    "blob binary, rules array<string>, "
    "hits array<struct<rule: string, gaps: array<int>, lengths: array<int>, secret_lengths: array<int>>>"
)


def blob_of(text: str) -> Column:
    """The address of a text by its content; a null text counts as empty."""
    return F.unhex(F.sha2(text_of(text), 256))


def _hit(rule: Rule) -> Column:
    """Where a rule matches the column text: the number of characters before
    each match, those of the match and those of its secret.  Null without any."""
    pattern = F.lit(rule.pattern)

    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.char_length(part))

    return F.when(
        F.regexp_like("text", pattern),
        F.struct(
            F.lit(rule.key).alias("rule"),
            lengths(F.split("text", rule.pattern)).alias("gaps"),
            lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("lengths"),
            lengths(F.regexp_extract_all("text", pattern, F.lit(rule.group))).alias("secret_lengths"),
        ),
    )


def scan_unseen(texts: DataFrame, rules: tuple[Rule, ...], ledger: str) -> DataFrame:
    """Scans the column text of all rows with every rule version that the
    ledger folder doesn't know for that content, and adds the results to it.
    Returns the ledger.

    Each added row stands for itself, so a scan that was cut short or repeated
    does no harm: the next one goes on with what is missing."""
    spark = texts.sparkSession
    # An empty batch makes sure that the folder exists.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
    seen = known.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    # Copies of a text are folded before the shuffle, and the join needs no other.
    blobs = texts.select(blob_of("text").alias("blob"), text_of("text").alias("text"))
    each = blobs.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left")
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    unseen = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    todo = each.select("blob", "text", unseen.alias("rules")).where(F.size("rules") > 0)
    hits = F.array(*[F.when(F.array_contains("rules", rule.key), _hit(rule)) for rule in rules])
    found = todo.select("blob", "rules", F.array_compact(hits).alias("hits"))
    found.write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def spans_by_blob(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """blob and spans (kind, start, end) of every content with a secret by the
    current rule versions.  Ends are exclusive; spans go by start, then by the
    order of the rules."""
    shape = "rule string, number int, kind string, least int"
    listed = [(rule.key, number, rule.kind, rule.least) for number, rule in enumerate(rules)]
    current = F.broadcast(ledger.sparkSession.createDataFrame(listed, shape))
    hits = ledger.select("blob", F.inline("hits")).dropDuplicates(["blob", "rule"]).join(current, "rule")
    # A rule has one gap more than matches: the text after the last one.
    matches = hits.select(
        "blob", "number", "kind", "least", F.posexplode(F.arrays_zip("gaps", "lengths", "secret_lengths"))
    ).select("blob", "number", "kind", "least", "pos", "col.*")
    so_far = Window.partitionBy("blob", "number").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gaps").cast("long") + F.col("lengths")).over(so_far)
    spans = matches.withColumn("end", end).where(F.col("secret_lengths") >= F.col("least"))
    span = F.struct((F.col("end") - F.col("lengths")).alias("start"), "number", "kind", "end")
    ordered = spans.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    shown = F.transform("spans", lambda s: F.struct(*[s[name].alias(name) for name in ("kind", "start", "end")]))
    return ordered.select("blob", shown.alias("spans"))


def find_secrets(
    versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """All rows of `versions` without their text, with the column spans: the
    kind, start and end (in characters, end exclusive) of every secret.

    versions needs text; its other columns, such as the path and commit of a
    file, come back as they are, except one named spans.  A null text counts as
    empty.  `ledger` is the folder that remembers earlier scans; without one,
    every content is scanned."""
    ledger = ledger or work_folder(versions.sparkSession, "secret-ledger")
    found = spans_by_blob(scan_unseen(versions.select("text"), rules, ledger), rules)
    rows = versions.drop("spans").withColumn("_blob", blob_of("text")).drop("text")
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    joined = rows.join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
    return joined.withColumn("spans", F.coalesce("spans", none)).drop("_blob")

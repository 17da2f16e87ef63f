"""Secrets in versioned texts, with a ledger that remembers what was scanned.

A text is named by the hash of its content, so a text that occurs in many places or
versions is scanned once. The ledger holds one row per content and rule version.
A run scans only the pairs that the ledger lacks, adds them, and joins the findings
back to every place where the content occurs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from runlens.llm.frames import annotate


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` must have ``least`` characters, and ``span`` is the secret's place. Raise ``version`` with every change.

    ``hints``: a text without any of these lower-case strings can't match; none given means always look.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1
    hints: tuple[str, ...] = ()
    span: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
         hints=("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    # Shorter runs can't pass, so the pattern need not stop at each of them.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]+-----END [A-Z ]*PRIVATE KEY-----)?", hints=("-----begin",)),
    # Every run of characters is read once, up to the first place where a token may begin.
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?:(?!\beyJ)[A-Za-z0-9_-])*+(eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+)",
         hints=("eyj",), version=2, span=1),
    Rule("service_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,})",
         hints=("gh", "glpat-", "xox")),
)

SPAN = StructType([StructField("rule", StringType()), StructField("start", LongType()), StructField("end", LongType())])
FOUND = StructType([StructField("spans", ArrayType(SPAN))])


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(rule name, start, end) in code points by start, then in the order of the rules; matches of one rule do not overlap."""
    low = text.lower()
    found = []
    for order, rule in enumerate(rules):
        if rule.hints and not any(h in low for h in rule.hints):
            continue
        found += [(m.start(rule.span), order, m.end(rule.span)) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
    return [(rules[order].name, start, end) for start, order, end in sorted(found)]


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_history(docs: DataFrame, ledger: str, place: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks; return ``place``, ``blob`` and ``spans`` for every row.

    ``blob`` is the SHA-256 of the content, ``spans`` its secrets (rule, start,
    end) by start, then in the order of the rules. A null text counts as empty.
    ``place`` may be null or repeated; repeated rows each get their findings.
    Other columns are ignored. Texts are read only for content that some rule
    version has not seen. A stopped run adds all of its findings to the ledger or
    none, and the next run scans what is missing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(place).alias("place"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    wanted = F.array(*[F.lit(r.name) for r in rules])
    known = _ledger(spark, ledger)
    # One place stands for each content. Only this narrow table is grouped. Texts meet it by place and content, so the
    # copies of a common text stay spread over the tasks.
    owner = rows.groupBy("blob").agg(F.min("place").alias("place"))
    if known is None:
        owner = owner.withColumn("todo", wanted)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        owner = (owner.join(done, "blob", "left")
                 .withColumn("todo", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))).drop("done")
                 .where(F.size("todo") > 0))
    owner = owner.withColumnsRenamed({"blob": "own_blob", "place": "own_place"})
    unseen = rows.join(owner.hint("shuffle_hash"), (F.col("blob") == F.col("own_blob")) & F.col("place").eqNullSafe(F.col("own_place")))

    def start():
        def work(texts: list[str], todo: list[list[str]]):
            return [[[dict(zip(SPAN.names, s)) for s in find_secrets(t, tuple(r for r in rules if r.name in names))]
                     for t, names in zip(texts, todo)]]

        return work

    found = annotate(unseen.select("text", "blob", F.col("todo").alias("rules")), ["text", "rules"], start, FOUND)
    found.select("blob", "rules", "spans").write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    # Rows repeated in place and text were scanned as often, hence the sets.
    spans = (spark.read.parquet(ledger).where(F.size("spans") > 0)
             .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans"))
             .withColumn("spans", F.filter("spans", lambda s: F.array_contains(wanted, s.rule)))
             .withColumn("spans", F.array_sort(F.transform("spans", lambda s: F.struct(s.start, order[s.rule].alias("order"), s.end, s.rule))))
             .withColumn("spans", F.transform("spans", lambda s: F.struct(s.rule, s.start, s.end))))
    return (rows.select("place", "blob").join(spans, "blob", "left")
            .select(F.col("place").alias(place), F.lower(F.hex("blob")).alias("blob"),
                    F.coalesce("spans", F.array().cast(FOUND["spans"].dataType)).alias("spans")))


def redact(docs: DataFrame, found: DataFrame, place: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every secret that ``scan_history`` found in the same rows. Overlapping ones share a mark.

    All columns stay, whatever their names. Null and empty texts stay as they are.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])  # names that can't clash with those of the findings
    own_place, own_text = (f"c{names.index(name)}" for name in (place, text))
    some = found.where(F.size("spans") > 0).select(F.col(place).alias("place"), "blob", "spans").distinct()
    same = F.col(own_place).eqNullSafe(F.col("place")) & (F.sha2(own_text, 256) == F.col("blob"))

    def start():
        def work(texts: list[str | None], spans: list[list[dict] | None]):
            out = []
            for value, own in zip(texts, spans):
                if own:
                    parts, at = [], 0
                    for s in own:
                        if s["start"] >= at:
                            parts += [value[at:s["start"]], mark]
                        at = max(at, s["end"])
                    value = "".join([*parts, value[at:]])
                out.append(value)
            return (out,)

        return work

    marked = annotate(plain.join(some, same, "left"), [own_text, "spans"], start, StructType([StructField(own_text, StringType())]))
    return marked.select(*plain.columns).toDF(*names)

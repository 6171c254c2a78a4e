"""Find credentials in texts, also those whose parts only mean something together.

Assigned passwords and tokens, cloud access identifiers and long hexadecimal strings
are reported wherever they stand.  An account name, an address or a short password
alone is no leak.  These weak candidates are reported when a part that completes
them stands close by: a secret for accounts and addresses, either of those for a
weak secret.

Everything runs as SQL functions.  Spans come from cutting each text at the matches
of a pattern.  Close parts are found by an interval join: each part is listed under
the stretches of its text that it reaches, and only parts of one stretch are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.rows import OTHERS, carried
from billfold.storage import new_run_dir, write_parquet

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: In the order in which spans with the same start are listed.
STRONG = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
#: Characters that an assigned value must have.
MIN_VALUE = 8
WEAK = {
    "account": r"""(?<![\w.%+-])(?:[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+|(?i:user(?:name)?|login|client_?id|account)["']?[:=\x20]*[:=]\x20*["']?[\w.@-]{3,})""",
    "endpoint": r"""(?<![\w.])(?:(?:https?|ftp|s3|jdbc:\w{1,20}|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]{3,}|\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?![\w.]))""",
    "secret": r"""(?<!\w)(?i:pwd|pass(?:phrase|code)?|private_?key|credentials?|auth)["']?\x20*[:=]\x20*["']?[^\s"',;]{6,}""",
}
#: What completes a weak part.
SECRETS = ("assign", "hex", "secret")
COMPLETED_BY = {"account": SECRETS, "endpoint": SECRETS, "secret": ("access", "account", "endpoint")}
KINDS = [*STRONG, *WEAK]
#: Characters between two parts that belong together, at most.
REACH = 300
_STRETCH = 1_000
_COPIED = 256


def running_sums(values: Column) -> Column:
    """Sum of each value and all before it.

    Arrays grow by copying, so sums are gathered in short arrays first.
    """
    none = F.array().cast("array<int>")

    def add(sums: Column, value: Column) -> Column:
        total, full = sums["total"] + value, F.size(sums["last"]) == _COPIED
        return F.struct(
            F.when(full, F.concat(sums["done"], sums["last"])).otherwise(sums["done"]).alias("done"),
            F.when(full, F.array(total)).otherwise(F.concat(sums["last"], F.array(total))).alias("last"),
            total.alias("total"),
        )

    start = F.struct(none.alias("done"), none.alias("last"), F.lit(0).alias("total"))
    return F.aggregate(values, start, add, lambda sums: F.concat(sums["done"], sums["last"]))


def with_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add an array of (start, end, value) for each pattern; ``value`` is the length of its first group, if any."""
    for kind, pattern in patterns.items():
        grouped = kind == "assign"
        # Separate steps: a column that is used twice isn't computed twice.
        texts = texts.withColumn("matches", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        gaps = F.when(F.size("matches") > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>"))
        texts = texts.withColumn("gaps", F.transform(gaps, F.length))
        steps = F.zip_with("matches", F.slice("gaps", 1, F.size("matches")), lambda m, gap: F.length(m) + gap)
        texts = texts.withColumn("ends", running_sums(steps))

        def span(match: Column, end: Column) -> Column:
            value = F.length(F.regexp_extract(match, pattern, 1)) if grouped else F.lit(None).cast("int")
            return F.struct((end - F.length(match)).alias("start"), end.alias("end"), value.alias("value"))

        texts = texts.withColumn(kind, F.zip_with("matches", "ends", span)).drop("matches", "gaps", "ends")
    return texts


def _listed(parts: DataFrame, reach: int) -> DataFrame:
    """Parts under each stretch of text that they come close to."""
    first, last = (F.floor(x / _STRETCH) for x in (F.col("start") - reach, F.col("end") + reach))
    return parts.withColumn("stretch", F.explode(F.sequence(first, last)))


def find_credentials(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, spans, others.

    ``spans`` has kind, start and end of each finding, in characters, the end not included.
    They are sorted by start, then in the order of ``KINDS``.  ``others`` is a struct of the
    table's other columns, without the text.

    Null and empty texts have no findings.  Repeated rows get equal results, also with a null id.  An
    empty table gives an empty table.
    """
    texts = carried(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    found = with_spans(texts, STRONG | WEAK).withColumn("assign", F.filter("assign", lambda s: s["value"] >= MIN_VALUE))

    def named(kind: str) -> Column:
        order = F.lit(KINDS.index(kind))
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), order.alias("kind"), s["end"].alias("end")))

    found = found.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.concat(*map(named, STRONG)).alias("strong"),
        F.concat(*map(named, WEAK)).alias("weak"),
        OTHERS,
    )
    found = write_parquet(found, new_run_dir(docs.sparkSession, "credential-parts"))

    promising = found.where("size(weak) > 0 and size(weak) + size(strong) > 1")
    weak = _listed(promising.select("row", F.inline("weak")), 0)
    near = _listed(promising.select("row", F.inline(F.concat("strong", "weak"))), REACH)
    completes = F.lit(False)
    for kind, others in COMPLETED_BY.items():
        completes |= (weak["kind"] == KINDS.index(kind)) & near["kind"].isin([KINDS.index(k) for k in others])
    close = (near["start"] <= weak["end"] + REACH) & (near["end"] >= weak["start"] - REACH)
    linked = weak.join(near, (weak["row"] == near["row"]) & (weak["stretch"] == near["stretch"]) & close & completes, "left_semi")
    linked = linked.groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))

    spans = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(dict(found.dtypes)["strong"]))))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform(spans, lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(linked, "row", "left").select("doc_id", spans.alias("spans"), OTHERS)

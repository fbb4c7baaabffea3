"""Find credentials in texts, scanning each content once per rule version.

Every version of a file is known by the checksum of its content. A ledger
holds which rule versions have seen which content and what they found; a scan
reads contents only for rules that the ledger lacks, and joins findings back
to every path and version that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of credential: matches of `pattern` whose group `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    #: A text without this string has no match; saves the search.
    hint: str = ""
    version: int = 1


#: From BEGIN to its END line, whatever lies between but another BEGIN. Without an END: header lines and
#: the base64 run, in which line ends may be escaped.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\+[nrt])*+[A-Z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+(?:[A-Za-z0-9+/=\s]|\\+[nrt/])*+)"
)

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, hint="PRIVATE KEY-----", version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}", hint=".eyJ"),
    Rule("url_login", r"://[^\s:/@]++:[^\s/@]++@", hint="://"),
)
BASE = ("assign", "access", "hex")
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _found(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule's leftmost matches, in code points, the end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    # The text between matches gives their places.
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches))
    size = F.length if rule.group == 0 else lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(place).alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(size(pair["match"]) >= rule.least, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"),
        )

    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    cast = lambda s: s.cast(f"struct<at:bigint,spans:{SPANS}>")
    pairs = F.arrays_zip(between.alias("gap"), matches.alias("match"))
    spans = F.aggregate(pairs, first, lambda seen, pair: cast(step(seen, pair)), lambda seen: seen["spans"])
    possible = text.contains(rule.hint) if rule.hint else F.lit(True)
    return F.when(possible & text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def content(text: Column) -> Column:
    """The address of a content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scanned(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, rule, version, spans) for contents that some rule has not seen.

    `versions` has a text column, `ledger` rows of earlier scans. Equal texts are scanned once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = versions.select(content(F.col("text")).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    done = F.array().cast("array<string>")
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("done"))
        blobs = blobs.join(seen, "blob", "left").withColumn("done", F.coalesce("done", done))
    else:
        blobs = blobs.withColumn("done", done)
    columns = [
        F.when(
            ~F.array_contains("done", f"{rule.kind}@{rule.version}"),
            F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.version).alias("version"), _found(F.col("text"), rule, i).alias("spans")),
        )
        for i, rule in enumerate(rules)
    ]
    return blobs.select("blob", F.inline(F.array_compact(F.array(*columns))))


def findings(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of `versions` but text, with the array `spans` of (start, kind, end) in each.

    `kind` counts the rules from 0. One row per input row; a null or empty text has no spans.
    """
    rows = scanned(versions, ledger, rules)
    if ledger is not None:
        current = F.array(*[F.lit(f"{r.kind}@{r.version}") for r in rules])
        rows = rows.unionByName(ledger.select(rows.columns).where(F.array_contains(current, F.concat_ws("@", "rule", "version"))))
    found = rows.where(F.size("spans") > 0).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    kept = [c for c in versions.columns if c not in ("text", "spans", "blob")]
    paths = versions.select(*kept, content(F.col("text")).alias("blob"))
    return paths.join(found, "blob", "left").select(*kept, F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redacted(docs: DataFrame, mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each credential in their texts replaced by `mask`; other texts stay as they are."""
    found = scanned(docs, None, rules).where(F.size("spans") > 0)
    found = found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("__spans"))
    text = F.col("text")

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, (seen["at"] + 1).cast("int"), (span["start"] - seen["at"]).cast("int"))
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(span["start"] >= seen["at"], F.concat(seen["out"], gap, F.lit(mask))).otherwise(seen["out"]).alias("out"),
        )

    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("__spans", first, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    joined = docs.withColumn("__blob", content(text)).join(found.withColumnRenamed("blob", "__blob"), "__blob", "left")
    return joined.withColumn("text", F.when(F.col("__spans").isNull(), text).otherwise(clean)).select(*docs.columns)


def _joined(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a checksum of the basic kinds' spans."""
    found = findings(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE)],
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] < len(BASE))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )

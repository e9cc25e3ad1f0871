"""Secret scanning with an incremental ledger of text versions.

Every historical version of a file is addressed by the SHA-256 of its text, so a
text that many paths or many versions hold is scanned once. The ledger records,
per text and rule version, the spans found; a later run scans only the pairs of
text and rule version that the ledger lacks, and joins findings back to every
path. All of it is built from DataFrame functions.

Defined results: a null text counts as empty and has no findings; repeated rows
each get their findings; other columns of the input are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.rows import unpack_row, with_row

SPAN = "struct<start:int,rank:int,end:int,rule:string,version:int>"
MASK = "[secret]"
CHUNK = 4096


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if its group ``value`` has ``least`` characters or more."""

    name: str
    version: int
    pattern: str
    value: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


# Runs of one character class are greedy, so a lower bound inside the pattern
# finds the same runs as a check afterwards. It does not for ASSIGN, where a
# short value may hold the next keyword.
ASSIGN = Rule(
    "assign", 1,
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
)
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16)
HEX = Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32)
BASE_RULES = (ASSIGN, ACCESS, HEX)
# A key goes to its END line. Without one, it has the header fields and the long
# base64 runs that follow, and a shorter last run if it is padded or fills a line.
# Line breaks may be written as \n. Possessive repeats keep the matcher's stack flat.
PRIVATE_KEY = Rule(
    "private_key", 2,
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:(?:\s|\\[nr])++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{24,}+)++"
    r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/]++=++|(?:\R|\\n)[ \t]*+[A-Za-z0-9+/]++(?=[ \t]*+(?:[\r\n]|\z)|\\[nr]))?+)?+)",
    0, 1,
)
WEB_TOKEN = Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1)
ALL_RULES = (*BASE_RULES, PRIVATE_KEY, WEB_TOKEN)


def blob_id(text: Column) -> Column:
    """The content address of a text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def measure_matches(text: Column, rule: Rule, rank: int) -> Column:
    """Lengths of the rule's leftmost non-overlapping matches and of the gaps before them, in code points.

    What follows the last match comes as one more gap.
    """
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)).alias("value"),
    )
    measured = F.transform(pieces, lambda piece, place: F.struct(
        F.lit(rank).alias("rank"), F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"),
        place.alias("place"), F.length(piece["gap"]).alias("gap"), F.length(piece["hit"]).alias("hit"),
        (F.length(piece["value"]) >= rule.least).alias("counts"),
    ))
    return F.when(text.rlike(rule.pattern), measured)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """New ledger entries for the texts of ``versions`` (column ``text``).

    Returns ``blob``, ``rules`` (the rule versions that were run) and ``spans``.
    Append the result to the ledger: a text then has one entry per run that had
    rule versions to add.
    """
    blobs = versions.select(blob_id(F.col("text")).alias("blob"), "text").dropDuplicates(["blob"])
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    if ledger is None:
        todo = blobs.withColumn("rules", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        todo = (
            blobs.join(seen, "blob", "left")
            .withColumn("rules", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("rules") > 0)
        )
    measured = F.array_compact(F.array(*[
        F.when(F.array_contains("rules", rule.key), measure_matches(F.col("text"), rule, rank))
        for rank, rule in enumerate(rules)
    ]))
    # One row for each match, so that running sums give the positions in linear time.
    matches = todo.select("blob", "rules", F.explode_outer(F.flatten(measured)).alias("match")).select("blob", "rules", "match.*")
    so_far = Window.partitionBy("blob", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(so_far).cast("int"))
    span = F.struct((F.col("end") - F.col("hit")).alias("start"), "rank", "end", "rule", "version").cast(SPAN)
    return placed.groupBy("blob").agg(
        F.first("rules").alias("rules"), F.array_sort(F.collect_list(F.when(F.col("counts"), span))).alias("spans")
    )


def update_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """Scan what the ledger stored at ``path`` lacks, append it there, and return the whole ledger.

    A missing ledger is begun. Runs at the same time may scan a text twice, which
    changes no finding.
    """
    spark = versions.sparkSession
    empty = spark.range(0).select(
        F.lit("").alias("blob"), F.array().cast("array<string>").alias("rules"), F.array().cast(f"array<{SPAN}>").alias("spans")
    )
    empty.write.mode("ignore").parquet(path)
    scan_unseen(versions, spark.read.parquet(path), rules).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """One row, ``blob`` and ``span``, for each finding of the current rule versions."""
    current = [rule.key for rule in rules]
    return ledger.select("blob", F.explode("spans").alias("span")).where(
        F.concat_ws("@", "span.rule", "span.version").isin(current)
    )


def spans_of_paths(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """``versions`` with the column ``spans``: all findings of the current rule versions in its text."""
    found = findings(ledger, rules).groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    joined = with_row(versions, blob_id(F.col("text")).alias("blob")).join(found, "blob", "left")
    filled = joined.withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")))
    return unpack_row(filled, versions.columns, "spans")


def render(spans: Column) -> Column:
    """``rule:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def between(chunks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of a text cut into chunks of ``CHUNK`` characters."""
    first, last = (F.floor(place / CHUNK).cast("int") for place in (start, end))
    head = F.substring(F.get(chunks, first), start % CHUNK + 1, F.least(end - start, F.lit(CHUNK)))
    middle = F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0)))
    tail = F.when(last > first, F.substring(F.get(chunks, last), F.lit(1), end % CHUNK))
    return F.concat_ws("", head, middle, tail)


def mask_secrets(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """``versions`` with every finding, or run of overlapping findings, in ``text`` replaced by ``[secret]``."""
    earlier = Window.partitionBy("blob").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.struct(F.coalesce(F.max("span.end").over(earlier), F.lit(0)).alias("start"), F.col("span.start").alias("end"))
    gaps = (
        findings(ledger, rules).select("blob", "span.end", kept.alias("gap")).groupBy("blob")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("gap.start") <= F.col("gap.end"), F.col("gap")))).alias("gaps"),
            F.max("end").alias("rest"),
        )
    )
    joined = with_row(versions, blob_id(F.col("text")).alias("blob")).join(gaps, "blob", "left")
    chunks = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    ends = F.array_append("gaps", F.struct(F.col("rest").alias("start"), F.length("row.text").alias("end")))
    # The chunks are an element here, so that they are cut once and not for each gap.
    masked = F.transform(F.array(chunks), lambda cut: F.array_join(F.transform(ends, lambda gap: between(cut, gap["start"], gap["end"])), MASK))
    text = F.when(F.col("gaps").isNotNull(), masked[0]).otherwise(F.col("row.text"))
    return unpack_row(joined.select("row", text.alias("text")), versions.columns, "text")

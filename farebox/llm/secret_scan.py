"""Secrets in texts, with the parts of a credential linked to each other.

Passwords in assignments, cloud access keys and long hexadecimal strings are reported
wherever they stand.  Other parts of a credential are too common to report alone: login
names, opaque strings and service addresses.  Such a weak part counts only if its
complements stand within SCOPE characters: a secret for a login name, an identifier for
an opaque string, both for an address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.frames import same_document, text_digest, written

#: Characters between parts of one credential, at most.
SCOPE = 200


@dataclass(frozen=True)
class Kind:
    name: str
    role: str
    pattern: str
    #: A match counts if this group has so many characters at least.
    group: int = 0
    least: int = 1
    weak: bool = False
    #: Cheap to look for, and in every text that has a match: a string, or a pattern if it starts with "(".
    clue: str = ""


ASSIGNMENT = r"""(?:[A-Za-z]["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=@-])"""

KINDS = (
    Kind(
        "assign",
        "secret",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        clue=ASSIGNMENT,
    ),
    Kind("access", "identifier", r"AKIA[A-Z0-9]{16,}", clue="AKIA"),
    Kind("hex", "secret", r"[0-9a-f]{24,}"),
    Kind("login", "identifier", r"""(?i:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", weak=True, clue=ASSIGNMENT),
    Kind("opaque", "secret", r"(?<![A-Za-z0-9+/])(?=[a-z+/]*[A-Z0-9])(?=[A-Z+/]*[a-z0-9])[A-Za-z0-9+/]{32,}+={0,2}", weak=True),
    Kind("endpoint", "endpoint", r"(?:https?|ftp|ssh|jdbc:[a-z]+|[a-z]+sql|mongodb|redis|amqps?)://[A-Za-z0-9.-]+(?::[0-9]+)?", weak=True, clue="://"),
)
BASE = [kind.name for kind in KINDS if not kind.weak]


def _matches(text: Column, rank: int, kind: Kind) -> Column:
    """Per match: its kind and number, the characters since the match before, its length and that of its group."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern)
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    row = F.arrays_zip(whole.alias("whole"), between.alias("between"), value.alias("value"))
    rows = F.filter(
        F.transform(
            row,
            lambda x, i: F.struct(
                F.lit(rank).alias("rank"),
                i.alias("number"),
                F.length(x["between"]).alias("skipped"),
                F.length(x["whole"]).alias("length"),
                (F.length(x["value"]) >= kind.least).alias("counts"),
            ),
        ),
        lambda x: x["length"].isNotNull(),
    )
    clue = F.regexp_like(text, F.lit(kind.clue)) if kind.clue[:1] == "(" else F.contains(text, F.lit(kind.clue))
    return F.when(clue & F.regexp_like(text, F.lit(kind.pattern)), rows).otherwise(F.array().cast(_MATCH))


_MATCH = "array<struct<rank:int,number:int,skipped:int,length:int,counts:boolean>>"


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, rank, start, end) of all parts, weak ones included; rank is the place in KINDS.

    Positions count characters, and the end is exclusive.  Matches of one kind never overlap.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[_matches(F.col("text"), rank, kind) for rank, kind in enumerate(KINDS)])
    rows = documents.select("doc_id", text_digest(F.col("text")).alias("digest"), text.alias("text"))
    rows = rows.select("doc_id", "digest", F.explode(found).alias("part")).select("doc_id", "digest", "part.*").distinct()
    so_far = Window.partitionBy("doc_id", "digest", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("skipped") + F.col("length")).over(so_far))
    return rows.where("counts").select("doc_id", "digest", "rank", (F.col("end") - F.col("length")).alias("start"), "end")


def linked(parts: DataFrame) -> DataFrame:
    """The parts to report: all strong ones, and the weak ones with their complements in scope.

    An interval join: each identifier and secret reaches SCOPE characters to both sides.
    It is entered under every stretch of SCOPE characters that it reaches, and a weak part
    looks it up under every stretch in which it lies, so that long parts are linked at either end.
    """
    weak = F.col("rank").isin([i for i, kind in enumerate(KINDS) if kind.weak])
    role = F.element_at(F.array(*[F.lit(kind.role) for kind in KINDS]), F.col("rank") + 1)
    stretches = F.sequence(F.floor((F.col("start") - SCOPE) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE))
    reaching = parts.where(role != "endpoint").select(
        F.col("doc_id").alias("other_id"),
        F.col("digest").alias("other_digest"),
        role.alias("other_role"),
        (F.col("start") - SCOPE).alias("from"),
        (F.col("end") + SCOPE).alias("to"),
        F.explode(stretches).alias("stretch"),
    )
    lies_in = F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))).alias("at")
    wanted = parts.where(weak).select("*", role.alias("own_role"), lies_in)
    near = wanted.join(
        reaching,
        wanted["doc_id"].eqNullSafe(reaching["other_id"])
        & (wanted["digest"] == reaching["other_digest"])
        & (wanted["at"] == reaching["stretch"])
        & (wanted["start"] <= reaching["to"])
        & (wanted["end"] >= reaching["from"])
        & (wanted["own_role"] != reaching["other_role"]),
    )
    roles = near.groupBy("doc_id", "digest", "rank", "start", "end", "own_role").agg(
        F.max((F.col("other_role") == "secret")).alias("secret"), F.max(F.col("other_role") == "identifier").alias("identifier")
    )
    complete = roles.where((F.col("own_role") != "endpoint") | (F.col("secret") & F.col("identifier")))
    return parts.where(~weak).union(complete.select(parts.columns))


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, secrets) of the documents with any; each secret is (start, rank, end), in this order."""
    parts = linked(written(candidates(documents), "secret-parts"))  # read three times, found once
    spans = F.sort_array(F.collect_list(F.struct("start", "rank", "end")))
    return parts.groupBy("doc_id", "digest").agg(spans.alias("secrets"))


def scan(documents: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``documents`` (doc_id, text), with an array of (kind, start, end).

    NULL and empty texts hold no secrets.  Repeated rows get the same result each.
    """
    rows = documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
    found = find_secrets(documents)
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    named = F.transform(
        F.coalesce(found["secrets"], F.array()),
        lambda x: F.struct(F.element_at(names, x["rank"] + 1).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )
    return rows.join(found, same_document(rows, found), "left").select(rows["doc_id"], named.alias("secrets"))


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``mask``; other columns stay as they are."""
    columns, found = documents.columns, find_secrets(documents)
    rows = documents.select(F.struct("*").alias("document"), "doc_id", text_digest(F.col("text")).alias("digest"))
    rows = rows.join(found, same_document(rows, found), "left").select("document", "secrets")
    text = F.col("document.text")

    def cut(done: Column, x: Column) -> Column:
        before = F.substring(text, done["at"] + 1, x["start"].cast("int") - done["at"])
        overlaps = (x["start"] < done["at"]) & (done["at"] > 0)
        return F.struct(
            F.greatest(done["at"], x["end"].cast("int")).alias("at"),
            F.when(overlaps, done["text"]).otherwise(F.concat(done["text"], before, F.lit(mask))).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(
        "secrets", start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    )
    own = [clean.alias(x) if x == "text" else F.col("document")[x].alias(x) for x in columns]
    masked = rows.where("secrets is not null").select(*own)
    return rows.where("secrets is null").select("document.*").union(masked)

"""Filtering of web addresses by hand-written and by mined rules.

Hand-written rules name a host (with all its subdomains) and the start of a
path; the longest rule that fits decides. Addresses that no such rule covers
are judged by association rules: FP-growth finds combinations of address
tokens that are frequent among labelled pages, and those whose pages are bad
with enough confidence become rules. A mined rule is filed under its rarest
token, so an address only meets the rules that one of its own tokens leads to.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablewatch.functions.text import ascii_lower
from stablewatch.llm.storage import stored
from stablewatch.operators.lookup import bounded_broadcast

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BAD = "label:bad"


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for NULL and for text without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct of
    ``length, rule, verdict``; NULL if none does. The rules are hand-written
    and become part of the plan."""
    found = [
        F.when(
            ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path)),
            F.struct(
                F.lit(len(rule_host + rule_path)).alias("length"),
                F.lit(rule_host + rule_path).alias("rule"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for verdict, rule_host, rule_path in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def address_tokens(url: Column) -> Column:
    """Distinct tokens of an address: parts of the host, folders of the path
    and names of query fields, each marked with where it stands."""
    hosts = F.transform(F.split(host_of(url), r"[.:@]"), lambda x: F.concat(F.lit("host:"), x))
    folders = F.transform(F.split(path_of(url), "[/._-]"), lambda x: F.concat(F.lit("path:"), x))
    fields = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1)), lambda x: F.concat(F.lit("field:"), x))
    every = F.concat(hosts, folders, F.coalesce(fields, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(every, lambda x: ~F.endswith(x, F.lit(":"))))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_pages: int = 20,
) -> DataFrame:
    """Token combinations whose pages are bad: ``choices, confidence, support``.

    ``labelled`` has ``url`` and ``bad`` (boolean). A combination must occur,
    with the bad label, in the share ``min_support`` of the labelled pages and
    be bad in the share ``min_confidence`` of its own; in ``min_pages`` pages
    at least, so few labels don't make rules of chance. Rows with a NULL url or
    label are left out.

    All tokens that reach the support are mined, wherever they stand in an
    address. Those that occur in the very same pages, such as the words of a
    title or the fields of a form, are mined as one, as their combinations
    would have no end and say the same. ``choices`` has the tokens of each part
    of a combination, and any of them stands for the part.
    """
    rows = stored(
        labelled.where("url is not null and bad is not null").select(
            F.monotonically_increasing_id().alias("page"), "bad", address_tokens(F.col("url")).alias("tokens")
        ),
        "address-tokens",
    )
    pages = rows.count()
    least = max(1, min_pages, math.ceil(min_support * pages))
    uses = rows.select("page", "bad", F.explode("tokens").alias("token"))
    same_pages = [F.bit_xor(F.xxhash64("page", F.lit(k))).alias(f"pages_{k}") for k in (0, 1)]
    frequent = uses.groupBy("token").agg(F.count_if("bad").alias("n_bad"), *same_pages).where(F.col("n_bad") >= least)
    parts = stored(
        frequent.groupBy("n_bad", "pages_0", "pages_1").agg(F.min("token").alias("part"), F.sort_array(F.collect_list("token")).alias("members")),
        "address-parts",
    )
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = stored(
        uses.join(bounded_broadcast(parts.select(F.col("part").alias("token"))), "token")
        .groupBy("page", "bad")
        .agg(F.collect_list("token").alias("parts"))
        .select(F.concat("parts", label).alias("items")),
        "address-baskets",
    )
    # Pages without a frequent token have no part in any rule.
    mined = max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / mined), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.monotonically_increasing_id().alias("rule_no"), "antecedent", "confidence", (F.col("support") * mined / max(1, pages)).alias("support")
    )
    return (
        stored(rules, "address-combinations")
        .withColumn("part", F.explode("antecedent"))
        .join(bounded_broadcast(parts.select("part", "members")), "part")
        .groupBy("rule_no", "confidence", "support")
        .agg(F.sort_array(F.collect_list("members")).alias("choices"))
        .select("choices", "confidence", "support")
    )


def match_mined(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """The most confident mined rule of each distinct ``url`` that has one:
    ``url, confidence, tokens``, with the tokens of the address that fit it."""
    rules = stored(mined.withColumn("rule_no", F.monotonically_increasing_id()), "mined-rules")
    uses = rules.select("rule_no", F.explode("choices").alias("members"))
    spread = uses.groupBy("members").agg(F.count(F.lit(1)).alias("uses"))
    filed = uses.join(spread, "members").groupBy("rule_no").agg(F.min_by("members", F.struct("uses", "members")).alias("members"))
    index = stored(rules.join(filed, "rule_no").select(F.explode("members").alias("token"), "choices", "confidence"), "address-rules")
    tokens = address_tokens(F.col("url"))
    met = (
        urls.select("url", tokens.alias("own"))
        .withColumn("token", F.explode("own"))
        .join(bounded_broadcast(index), "token")
        .where(F.forall("choices", lambda members: F.arrays_overlap(members, "own")))
        .withColumn("tokens", F.array_intersect(F.flatten("choices"), "own"))
    )
    best = F.max(F.struct("confidence", "tokens"))
    return met.groupBy("url").agg(best.alias("best")).select("url", "best.confidence", "best.tokens")


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: list[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    min_support: float = 0.002,
    min_confidence: float = 0.8,
) -> DataFrame:
    """One row for each row of ``pages``: ``id_col, host, path, rule, verdict,
    mined_tokens``.

    ``rule`` is the hand-written rule that decides, else NULL. Without one the
    verdict is ``block`` if a mined rule matches and ``allow`` otherwise, also
    for NULL and malformed addresses. Repeated rows are each judged; without
    labels nothing is mined.
    """
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    mined = mine_rules(labelled, min_support, min_confidence)
    blocked = match_mined(rows.where(F.col("url").isNotNull()), mined).select(F.col("url").alias("bad_url"), "tokens")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    return (
        rows.join(blocked, F.col("url") == F.col("bad_url"), "left")
        .withColumns({"host": host, "path": path})
        .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
        .select(
            id_col,
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce(F.col("found.verdict"), F.when(F.col("tokens").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            F.col("tokens").alias("mined_tokens"),
        )
    )

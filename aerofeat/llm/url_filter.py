"""URL rules by cascades of Bloom filters.

A rule names a host with its subdomains and the start of a path, such as
``example.com/en/``.  Every URL has a few keys that a rule could name: each parent domain
with each start of its path.  All keys of all URLs are the universe, and two cascades say
for each of them exactly whether it is listed as allowed or as blocked:

* the first filter holds the listed keys,
* the second those unlisted keys of the universe that the first takes for listed,
* the third those listed keys that the second takes for unlisted, and so on until a
  filter errs no more.

The cascades are a few bits for each rule.  URLs are judged where they lie, with column
functions alone, and never join the rules.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(F.regexp_extract(_behind_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key by which a rule could name a URL, given the lengths of the rules' paths."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.transform(F.array(*map(F.lit, lengths)), lambda n: F.substring(path, F.lit(1), n)),
                      lambda start, i: F.length(start) == F.get(F.array(*map(F.lit, lengths)), i))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda start: F.concat(d, start))))


class BloomFilter:
    """A filter over strings whose bits are an array in the plan."""

    def __init__(self, keys: DataFrame, n: int, hashes: int, seed: int):
        self.size, self.hashes, self.seed = 64 * ceil(1.45 * n * hashes / 64), hashes, seed
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("at"))
        words = places.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("bits"))
        filled = dict(words.collect())  # a few bits for each key of the filter
        # One string that becomes an array once, when the plan is made.
        text = ",".join(str(filled.get(i, 0)) for i in range(self.size // 64))
        self.bits = F.split(F.lit(text), ",").cast("array<bigint>")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed * 1000 + i), key), F.lit(self.size)) for i in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        found = F.lit(True)
        for at in self._places(key):
            found = found & (F.getbit(F.get(self.bits, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return found


class FilterCascade:
    """Exact membership of ``listed`` keys for every key of ``universe``.

    Both tables have one column ``key`` without repeats; listed keys outside the universe
    cost nothing.  The first filter errs as rarely as the universe is larger than the list,
    so that the size of all filters follows the list.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame):
        inside = universe.join(listed, "key", "left_semi")
        outside = universe.join(listed, "key", "left_anti")
        n, rest = inside.count(), outside.count()
        self.levels: list[BloomFilter] = []
        while n:
            hashes = 1 if self.levels else max(1, ceil(log2(max(2, rest / n))))
            self.levels.append(BloomFilter(inside, n, hashes, seed=len(self.levels) + 1))
            wrong = outside.where(self.levels[-1].may_hold(F.col("key")))
            inside, outside = saved(wrong, "cascade"), inside
            n, rest = inside.count(), n

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed; right for every key of the universe."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            listed = F.when(~level.may_hold(key), F.lit(i % 2 == 1)).otherwise(listed)
        return listed


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every row; all other columns stay.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  The longest rule that fits
    decides.  Where none fits, ``rule`` is null and the verdict is ``default``, as it is for a
    null URL and for one without ``://``, whose host and path are empty.
    """
    spark = pages.sparkSession
    split = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).fillna(
        "", ["host", "path"])
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    keyed = split.withColumn("__keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = saved(keyed.select(F.explode("__keys").alias("key")).distinct(), "url-keys")
    verdicts = {verdict: FilterCascade(universe, spark.createDataFrame(
        [(rule,) for rule, own in rules.items() if own == verdict], "key string")) for verdict in ("allow", "block")}

    def fitting(key: Column) -> Column:
        verdict = F.when(verdicts["block"].holds(key), "block").when(verdicts["allow"].holds(key), "allow")
        return F.struct(F.length(key).alias("length"), key.alias("rule"), verdict.alias("verdict"))

    best = F.array_max(F.filter(F.transform("__keys", fitting), lambda k: k.verdict.isNotNull()))
    return (keyed.withColumn("__best", best)
            .withColumns({"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(default))})
            .drop("__keys", "__best"))

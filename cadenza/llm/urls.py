"""Allow and block pages by their URLs, with exact look-ups and no join.

A Bloom filter of the listed keys never misses one but lets some others pass.
The keys that could ever be asked for are known: those of the corpus.  So the
ones that pass by mistake go into a second filter, listed keys that the second
mistakes for those into a third, and so on until a level makes no mistake.  A
key is listed if the number of levels it passes in a row is odd, which is exact
for every key of the corpus.

The filters are arrays of 64-bit words that travel with the query plan.  Their
size is set by the listed keys: about 1.5 * log2(corpus keys / listed keys)
bits for each, a few megabytes for a million listed keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Level:
    words: tuple[int, ...]
    hashes: int
    seed: int

    def bits(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(64 * len(self.words)))
                for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        # Spark folds this to one literal, however many words there are.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        return F.forall(F.array(*self.bits(key)), lambda bit: F.getbit(
            F.get(words, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1)


def _level(keys: DataFrame, n: int, others: int, seed: int) -> Level:
    """A Bloom filter of n keys that lets about n / 2 of the others pass."""
    hashes = max(1, (2 * others // n).bit_length())
    size = 1 + int(1.45 * hashes * n) // 64
    empty = Level((0,) * size, hashes, seed)
    bits = keys.select(F.explode(F.array(*empty.bits(F.col("key")))).alias("bit"))
    filled = (bits.groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("value")).collect())
    words = [0] * size
    for row in filled:
        words[row["word"]] = row["value"]
    return Level(tuple(words), hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the listed keys from all others of the universe; both
    frames have one column, ``key``.  Listed keys outside the universe are left
    out: nobody asks for them."""
    universe = universe.where("key IS NOT NULL").distinct()
    inside = universe.join(listed.select("key").distinct(), "key", "left_semi").checkpoint()
    outside = universe.join(inside, "key", "left_anti")
    levels: list[Level] = []
    n, others = inside.count(), outside.count()
    while n:
        levels.append(_level(inside, n, others, len(levels)))
        passed = outside.where(levels[-1].holds(F.col("key"))).checkpoint()
        inside, outside, n, others = passed, inside, passed.count(), n
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed."""
    out = F.lit(len(levels) % 2 == 1)
    for depth in reversed(range(len(levels))):
        out = F.when(levels[depth].holds(key), out).otherwise(depth % 2 == 1)
    return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; both are empty
    for a null or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), \
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(rest[0], upper, lower), F.lit("")), F.coalesce(rest[1], F.lit(""))


def _rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """What a rule for this URL could be.  A shape is how many labels a rule's host
    and how many characters its path has; of a host, only its last labels count."""
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    fitting = F.filter(F.array(*(F.struct(F.lit(k).alias("labels"), F.lit(n).alias("n")) for k, n in shapes)),
                       lambda x: (x["labels"] <= labels) & (x["n"] <= F.length(path)))
    return F.transform(fitting, lambda x: F.concat(
        F.call_function("substring_index", host, F.lit("."), -x["labels"]), F.substring(path, F.lit(1), x["n"])))


def judge_urls(pages: DataFrame, rules: DataFrame, unwanted: DataFrame,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block each page by its URL.

    ``rules`` has (host, path, verdict): a rule fits its host and all
    subdomains where the URL's path starts with the rule's, and the longest rule
    wins.  Pages that no rule fits are blocked if ``unwanted`` (host) lists
    their host, else allowed.

    Returns (id, host, path, rule, verdict), one row per page; ``rule`` is the
    rule's host and path, or null.  A null or malformed URL has an empty host
    and path, fits no rule and is allowed.  An empty table gives an empty
    result; other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict",
                         F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("n"))
    shapes = sorted(map(tuple, rules.select("labels", "n").distinct().collect()))
    keys = _rule_keys(F.col("host"), F.col("path"), shapes or [(1, 0)])
    universe = parsed.select("host", "path").distinct().select(F.explode(keys).alias("key")) \
        .distinct().checkpoint()
    allowing, blocking = (build_cascade(rules.where(F.col("verdict") == v), universe)
                          for v in ("allow", "block"))
    hosts = build_cascade(unwanted.select(F.col("host").alias("key")),
                          parsed.select(F.col("host").alias("key")))

    fitting = F.filter(keys, lambda k: is_listed(k, allowing) | is_listed(k, blocking))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k), k.alias("key"))))["key"]
    ruled = parsed.withColumn("rule", longest)
    blocked = F.when(F.col("rule").isNull(), is_listed(F.col("host"), hosts)) \
        .otherwise(is_listed(F.col("rule"), blocking))
    return ruled.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))


#: Which parts of the web the corpus takes: host, path, verdict.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Host names with one of these words are not wanted where no rule speaks.
UNWANTED_WORDS = ["adult", "bets", "casino", "cheap", "loan", "pills", "poker", "porn", "replica",
                  "spam", "warez", "xxx"]


def judged_pages(spark, root: str) -> DataFrame:
    """Every crawled page with the rule that fits it and the verdict."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    host = host_and_path(F.col("url"))[0]
    unwanted = pages.select(host.alias("host")).where(
        F.col("host").rlike(rf"(^|[.-])({'|'.join(UNWANTED_WORDS)})([.-]|$)")).distinct()
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"),
                      unwanted)

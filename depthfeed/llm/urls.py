"""URL filters: exact rule membership from a cascade of Bloom filters.

A rule is a host and the start of a path, such as ``example.com/en/``. It fits
a URL if it stands among the URL's keys: each of the host's suffixes with each
start of the path that ends in a slash. A Bloom filter of the rules finds them
among the keys but lets some other keys through. Since all keys of the corpus
can be tried beforehand, these mistakes are known and fill a second filter;
rules that pass the second by mistake fill a third, and so on until a filter
makes no mistake. For every key of the corpus the cascade then answers
exactly, and no page is joined with the rules.

The first filter is made so fine that about as many other keys pass as there
are rules. All filters together take a few bytes for each rule and one bit
more for each doubling of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthfeed.llm.words import mixed

#: Bits for each key in all filters but the first.
BITS = 8


@dataclass(frozen=True)
class Rule:
    host: str
    #: Starts and ends with a slash.
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
#: What holds where no rule fits.
OTHERWISE = "allow"


class BloomFilter:
    """Set membership for 64-bit hashes, with some mistakes among those left out. ``salt`` makes filters independent."""

    def __init__(self, hashes: np.ndarray, bits_each: int, salt: int):
        self.size = np.uint64(max(64, bits_each * len(hashes)))
        self.rounds, self.salt = max(1, round(bits_each * math.log(2))), np.uint64(salt)
        self.bits = np.zeros(int(self.size), bool)
        for place in self._places(hashes):
            self.bits[place] = True
        self.bits = np.packbits(self.bits)

    def _places(self, hashes):
        first = mixed(hashes + self.salt)
        step = mixed(first) | np.uint64(1)
        return ((first + np.uint64(i) * step) % self.size for i in range(self.rounds))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self._places(hashes):
            found &= (self.bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        return found


def cascade_holds(filters: list[BloomFilter], hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is listed: the first filter that doesn't hold it settles that."""
    listed, left = np.zeros(len(hashes), bool), np.arange(len(hashes))
    for level, level_filter in enumerate(filters):
        listed[left] = level % 2 == 0
        passed = level_filter.holds(hashes[left])
        listed[left[~passed]] = level % 2 == 1
        left = left[passed]
    return listed


def deepened(filters: list[BloomFilter], listed: np.ndarray, mistakes: np.ndarray) -> list[BloomFilter]:
    """Add filters behind the first, which holds all of ``listed`` and by mistake ``mistakes``."""
    inside, outside = mistakes, listed
    filters = list(filters)
    while len(inside):
        filters.append(BloomFilter(inside, BITS, salt=len(filters)))
        inside, outside = outside[filters[-1].holds(outside)], inside
    return filters


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's lower-cased host, and its path up to the query or fragment. Both are empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def url_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """The rules that could fit a URL: host suffixes of up to ``labels`` names with path starts of up to ``folders`` slashes."""
    upto = lambda size, most: F.when(size > 0, F.sequence(F.lit(1), F.least(size, F.lit(most)))).otherwise(F.array().cast("array<int>"))
    names, parts = F.split(host, r"\."), F.split(path, "/", folders + 1)
    suffixes = F.transform(upto(F.size(names), labels), lambda n: F.array_join(F.slice(names, -n, n), "."))
    starts = F.transform(upto(F.size(parts) - 1, folders), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))


def filter_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The verdict on each page's URL: page_id, host, path, rule, verdict.

    A rule fits its host and all subdomains where the path starts with the
    rule's. The longest rule wins, of equally long ones that with the longer
    host. Where none fits, rule is null and the verdict is ``OTHERWISE``; so
    it is for null URLs and those without ``://``.
    """
    if any(not (r.path.startswith("/") and r.path.endswith("/")) for r in rules) or len({r.key for r in rules}) < len(rules):
        raise ValueError("rules need paths that start and end with a slash, and no rule may come twice")
    labels = max((r.host.count(".") + 1 for r in rules), default=1)
    folders = max((r.path.count("/") for r in rules), default=1)
    host, path = host_and_path(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "keys", url_keys(F.col("host"), F.col("path"), labels, folders)
    ).withColumn("hashes", F.transform("keys", lambda key: F.xxhash64(key)))
    verdicts = sorted({r.verdict for r in rules})
    cascades = dict(zip(verdicts, _cascades(keyed, [[r for r in rules if r.verdict == verdict] for verdict in verdicts])))

    def judge(batches):
        for batch in batches:
            keys, row = batch["keys"].flatten(), pc.list_parent_indices(batch["keys"]).to_numpy()
            hashes = batch["hashes"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            length = pc.binary_length(keys).to_numpy(zero_copy_only=False)
            host_length = pc.find_substring(keys, "/").to_numpy(zero_copy_only=False)
            rule, verdict = np.full(len(batch), -1), np.full(len(batch), -1)
            listed = np.full(len(keys), -1)
            for number, name in enumerate(verdicts):
                listed[cascade_holds(cascades[name], hashes)] = number
            fits = np.flatnonzero(listed >= 0)
            # The last of each row's rules stays: the longest.
            fits = fits[np.lexsort((host_length[fits], length[fits], row[fits]))]
            rule[row[fits]], verdict[row[fits]] = fits, listed[fits]
            chosen = pa.array(rule, mask=rule < 0)
            names = pa.array([*verdicts, OTHERWISE]).take(pa.array(np.where(verdict < 0, len(verdicts), verdict)))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], keys.take(chosen), names],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return keyed.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string")


def _cascades(keyed: DataFrame, lists: list[list[Rule]]) -> list[list[BloomFilter]]:
    """For each list of rules the filters that tell them from all other keys of the corpus, which is read twice for all."""
    if not lists:
        return []
    rows = [(number, rule.key) for number, rules in enumerate(lists) for rule in rules]
    listed = keyed.sparkSession.createDataFrame(rows, "list int, key string").withColumn("hash", F.xxhash64("key"))

    def hashes_of(found) -> list[np.ndarray]:
        by_list = [[] for _ in lists]
        for row in found.select("list", "hash").collect():
            by_list[row["list"]].append(row["hash"])
        return [np.array(hashes, np.int64).view(np.uint64) for hashes in by_list]

    hashes = hashes_of(listed)
    n_keys = keyed.agg(F.sum(F.size("keys"))).first()[0] or 0
    firsts = [BloomFilter(own, BITS + math.ceil(math.log2(max(1, n_keys / len(own))) / math.log(2)), salt=0) for own in hashes]

    def passing(batches):
        for batch in batches:
            values = batch["hash"].to_numpy(zero_copy_only=False).view(np.uint64)
            for number, first in enumerate(firsts):
                found = batch.filter(pa.array(first.holds(values)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number, np.int32)), *found.columns], names=["list", "key", "hash"])

    keys = keyed.select(F.explode(F.arrays_zip("keys", "hashes")).alias("k")).select(F.col("k.keys").alias("key"), F.col("k.hashes").alias("hash"))
    passed = keys.mapInArrow(passing, "list int, key string, hash bigint").distinct()
    mistakes = hashes_of(passed.join(listed, ["list", "key"], "left_anti").select("list", "hash").distinct())
    return [deepened([first], own, wrong) for first, own, wrong in zip(firsts, hashes, mistakes)]

"""How the sources of a language differ in their words.

Words are runs of letters inside the chunks that white space parts.  A chunk
such as ``(word,`` occurs again and again, so every distinct chunk is searched
for words once, and its words are joined back to the texts that have it.
Shares are whole billionths and all sums are exact, so reruns agree to the
last digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.pieces import found_lines, hashed, in_pieces, met_words, numbers_of, with_found, words_of

#: Keeps ASCII letters, the bytes of all other characters and line ends, and makes the rest spaces.
LETTERS = bytes(c if c >= 0x80 or c == 10 or chr(c).isalpha() else 32 for c in range(256))
#: Added to every count, so that a term that a source lacks has a share as well.
PRIOR = 5
COUNTED = "part int, groups array<struct<lang: string, source: string>>, terms binary, rows binary"
KEPT = "lang string, term string, n long, held map<string, long>"


def _terms(chunks: list[bytes], n: np.ndarray) -> list[bytes]:
    """The terms of each chunk, parted by spaces."""
    return b"\n".join(chunks).decode("utf-8", "replace").encode().translate(LETTERS).split(b"\n")


def _occurrences(n_terms: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts given as chunk ``numbers``: the chunk that each term stands in, and where its chunk lists it."""
    times = n_terms[numbers]
    chunk = np.repeat(np.arange(len(numbers)), times)
    nth = np.arange(len(chunk)) - np.repeat(np.cumsum(times) - times, times)
    return chunk, (np.cumsum(n_terms) - n_terms)[numbers[chunk]] + nth


def _counted(parts: int):
    """Per piece and source, how many documents have each term and how often, packed by a hash of the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, lengths, numbers, words, found in zip(*(batch[c] for c in ("rows", "lengths", "numbers", "words", "found"))):
                lengths, numbers = numbers_of(lengths), numbers_of(numbers)
                known: dict = {}
                of_chunk = [[known.setdefault(t, len(known)) for t in line.split()] for line in found_lines(found, len(words_of(words)))]
                if not known:
                    continue
                n_terms = np.fromiter(map(len, of_chunk), np.int64, len(of_chunk))
                terms = np.array([t for own_terms in of_chunk for t in own_terms], np.int64)

                groups: dict = {}
                group = np.array([groups.setdefault((r["lang"], r["source"]), len(groups)) for r in own.values.to_pylist()])
                # Documents of one group get neighbouring places, so one sort puts terms, groups and documents in order.
                by_group = np.argsort(group, kind="stable")
                place = np.empty(len(group), np.int64)
                place[by_group] = np.arange(len(group))
                chunk, listed_at = _occurrences(n_terms, numbers)
                held, times = np.unique(terms[listed_at] * len(group) + np.repeat(place, lengths)[chunk], return_counts=True)
                term, doc = np.divmod(held, len(group))
                group = group[by_group][doc]
                first = np.flatnonzero(np.diff(term * len(groups) + group, prepend=-1))
                docs, total = np.diff(first, append=len(held)), np.add.reduceat(times, first)
                term, group = term[first], group[first]

                names = list(known)
                part = (hashed(names) % parts)[term]
                order = np.argsort(part, kind="stable")
                listed = pa.array([[{"lang": lang, "source": source} for lang, source in groups]])
                for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                    heads = np.flatnonzero(np.diff(term[at], prepend=-1))
                    rows = np.stack([np.repeat(np.arange(len(heads)), np.diff(heads, append=len(at))), group[at], docs[at], total[at]])
                    packed = (b" ".join([names[k] for k in term[at[heads]]]), rows.astype(np.uint32).tobytes())
                    columns = [pa.array([part[at[0]]], pa.int32()), listed, *(pa.array([zstandard.compress(x, 1)]) for x in packed)]
                    yield pa.record_batch(columns, ["part", "groups", "terms", "rows"])

    return count


def _kept(least_docs: int):
    """The terms of a part that enough documents of a language have, with their counts by source."""

    def keep(table: pa.Table) -> pa.Table:
        listed = [[(g["lang"], g["source"]) for g in groups] for groups in table["groups"].to_pylist()]
        groups = sorted({group for own in listed for group in own})
        number, known = {group: k for k, group in enumerate(groups)}, {}
        found = []
        for own, terms, rows in zip(listed, table["terms"], table["rows"]):
            term, group, docs, n = numbers_of(rows).reshape(4, -1)
            term = np.array([known.setdefault(t, len(known)) for t in words_of(terms)], np.int64)[term]
            found.append(np.stack([term * len(groups) + np.array([number[g] for g in own])[group], docs, n]))
        key, docs, n = np.concatenate(found, axis=1)
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        docs, n = np.add.reduceat(docs[order], first), np.add.reduceat(n[order], first)
        term, group = np.divmod(key[order[first]], len(groups))

        # Groups are sorted, so those of a term and language are neighbours.
        langs = np.cumsum([a[0] != b[0] for a, b in zip(groups, [groups[0], *groups])])[group]
        starts = np.flatnonzero(np.diff(term * len(groups) + langs, prepend=-1))
        ends = np.append(starts[1:], len(term))
        enough = np.add.reduceat(docs, starts) >= least_docs
        names, kept = list(known), list(zip(starts[enough].tolist(), ends[enough].tolist()))
        held = [[(groups[g][1], c) for g, c in zip(group[a:b].tolist(), n[a:b].tolist())] for a, b in kept]
        columns = [
            pa.array([groups[group[a]][0] for a, _ in kept], pa.string()),
            pa.array([names[term[a]].decode() for a, _ in kept], pa.string()),
            pa.array(np.add.reduceat(n, starts)[enough]),
            pa.array(held, pa.map_(pa.string(), pa.int64())),
        ]
        return pa.table(columns, ["lang", "term", "n", "held"])

    return keep


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of terms and language, the summed differences between its sources' shares."""
    for batch in batches:
        terms: dict = {}
        for lang, shares in zip(batch["lang"].to_pylist(), batch["shares"]):
            terms.setdefault(lang, []).append(shares.values.to_numpy())
        for lang, shares in terms.items():
            table = np.array(shares)
            for k in range(table.shape[1]):
                sums = np.abs(table - table[:, k : k + 1]).sum(axis=0)
                yield pa.record_batch([pa.array([lang]), pa.array([k], pa.int32()), pa.array([sums])], ["lang", "at", "sums"])


def _share(n: str, total: str) -> str:
    """SQL for a term's share in billionths; decimals keep the product exact."""
    return f"1 + (1000000000BD * cast({n} + {PRIOR} as decimal(20, 0))) div cast({total} + {PRIOR} * terms as decimal(20, 0))"


def source_divergence(documents: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How far the sources of each language are apart, and by which terms.

    Terms count in a language if at least ``least_docs`` of its documents have
    them.  Returns ``lang, source, part, item, value, rank``: ``pair`` compares
    a source with every other one by the sum of differences in all terms'
    shares, and ``term`` gives the ``top`` terms that a source uses more than
    its language does.  The pairs of a language are as many as its sources
    squared.

    A null text, language or source counts as empty.  A source without any term
    still has its pairs, a language with one source has none, and repeated
    rows are documents of their own.  Other columns are ignored.
    """
    named = documents.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    pieces = in_pieces(named, ["lang", "source"])
    told = with_found(pieces, met_words(pieces), _terms)
    counted = told.mapInArrow(_counted(pieces.count() // 2 + 1), COUNTED)
    kept = counted.groupBy("part").applyInArrow(_kept(least_docs), KEPT).checkpoint()

    per_source = kept.select("lang", F.explode("held").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    per_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = named.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").na.fill({"total": 0})
    listed = F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources")
    sources = sources.groupBy("lang").agg(listed).join(per_lang, "lang", "left").checkpoint()

    shares = kept.join(sources, "lang").selectExpr(
        "lang",
        "term",
        f"{_share('n', 'lang_total')} AS usual",
        "sources.source AS names",
        f"transform(sources, s -> {_share('coalesce(held[s.source], 0)', 's.total')}) AS shares",
        "transform(sources, s -> held[s.source]) AS counts",
    )
    own = shares.select("lang", "term", "usual", F.explode(F.arrays_zip("names", "shares", "counts")).alias("s"))
    terms = own.where("s.counts > 0 and s.shares > usual").selectExpr("lang", "s.names AS source", "term AS item", "s.shares - usual AS value")
    sums = shares.select("lang", "shares").mapInArrow(_pair_sums, "lang string, at int, sums array<long>")
    sums = sums.select("lang", "at", F.posexplode("sums").alias("other", "value"))
    places = F.sequence(F.lit(0), F.size("sources") - 1)
    none = sources.select("lang", F.explode(places).alias("at"), places.alias("all")).select("lang", "at", F.explode("all").alias("other"), F.lit(0).alias("value"))
    pairs = sums.union(none).where("at != other").groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sources, "lang").selectExpr("lang", "sources[at].source AS source", "sources[other].source AS item", "value")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", terms))]
    both = ranked[0].union(ranked[1].where(F.col("rank") <= top))
    return both.select("lang", "source", "part", "item", "value", "rank")

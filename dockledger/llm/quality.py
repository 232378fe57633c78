"""A quality filter: text that a language model of trusted documents finds surprising is rejected.

The model is an interpolated, modified Kneser-Ney model over the bytes of words.  Digits count as one
symbol, white space as one space, and a word that repeats the word before it as a single sign, so
that looped words are as unlikely as they are in good prose.  Counts are kept in tables keyed by
n-gram.  Joining them gives each n-gram its probability, and joining these with a document's n-grams
gives its perplexity.

Bytes tell how words are spelled, not whether their order makes sense.  A second Kneser-Ney model, over
pairs of words, therefore says how much likelier each word is after the word before it than by itself.
Its table has every pair of the trusted text and grows with it, so documents are joined to it by a shuffle.

Abuse in fluent text is too rare to raise its perplexity much.  Words that mark abuse are therefore
learned from documents labelled as abusive, and text in which they are frequent is rejected as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import compress, count
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.config import saved, small, temporary_tables
from dockledger.llm.batches import slices
from dockledger.llm.columns import without_ids
from dockledger.llm.simhash import find_near_duplicates

ORDER = 3  # of the spelling model
HOT_KEYS = 500_000
FREQUENT_PAIRS = 4_000_000  # at most, 12 bytes each, are handed to all tasks
PASSES = 4  # over the text, each looking up a part of the rarer word pairs
GROUP_PAIRS = 100_000  # about as many rarer pairs does a task hold at once
MODEL_PARTS = 3  # of which one is shuffled at a time
MARK_BINS = 1 << 16
QUANTILE = 0.99
MARGIN = 16.0
TOLERANCE = 0.05
ABUSE_SHARE = 0.006

_DIGITS = bytes(48 if 48 <= b <= 57 else b for b in range(256))
_START, _END, _SAME = b"\x02", b"\x03", b"\x01"


def symbols(text: bytes | None, order: int = ORDER) -> np.ndarray:
    """What the model reads of a text: start signs, words and an end sign, as byte values."""
    words = (text or b"").translate(_DIGITS).split()
    told, at = [], 0
    for i in compress(count(1), map(eq, words, words[1:])):
        told += b" ".join([b"", *words[at:i]]), _SAME
        at = i + 1
    told.append(b" ".join([b"", *words[at:]]))
    return np.frombuffer(_START * (order - 1) + b"".join(told) + _END, np.uint8)


def ngrams(text: bytes | None, order: int = ORDER) -> np.ndarray:
    """The n-grams of a text as integers, first byte highest."""
    read = symbols(text, order).astype(np.int32)
    grams = np.zeros(len(read) - order + 1, np.int32)
    for i in range(order):
        grams = grams << 8 | read[i:len(read) - order + 1 + i]
    return grams


def ngram_counts(text: bytes | None, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and how often each occurs."""
    return np.unique(ngrams(text, order), return_counts=True)


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """gram and n, its count in the texts marked ``good`` (null if it is in others only), from rows of (good, text)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for good in (True, False):
                found = [ngrams(text.as_py(), order) for text in batch["text"].filter(pc.equal(batch["good"], good)).cast(pa.binary())]
                if found:
                    grams, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int32()), pa.array(counts * good, pa.int64())], ["gram", "n"])

    return texts.select("good", "text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.nullif(F.sum("n"), F.lit(0)).alias("n"))


def spelling(texts: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """row, doc_id, lang, good, length and surprise (in nats) of each text; ``model`` has the probability of every n-gram in them.

    The model is handed to all tasks.  It has at most 256 ** ``order`` n-grams, however much text there is.
    """
    rows = model.select("gram", F.ln("p").cast("float").alias("p")).orderBy("gram").toArrow()
    known = texts.sparkSession.sparkContext.broadcast((rows["gram"].to_numpy(), rows["p"].to_numpy()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, logs = known.value
        for batch in slices(batches):
            found = [ngram_counts(text.as_py(), order) for text in batch["text"].cast(pa.binary())]
            lengths = pa.array([int(n.sum()) for _, n in found], pa.int64())
            surprise = pa.array([-float(n @ logs[np.searchsorted(grams, g)].astype(float)) for g, n in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("row", "doc_id", "lang", "good")), lengths, surprise],
                                             ["row", "doc_id", "lang", "good", "length", "surprise"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("row", "doc_id", "lang", "good", "text").mapInArrow(run, f"row long, doc_id {id_type}, lang string, good boolean, length long, surprise double")


def discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many n-grams occur one to four times.

    An estimate outside (0, count] comes from too little text, and a usual value takes its place.
    """
    seen = {r["n"]: r["count"] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    n1, n2 = seen.get(1, 0), seen.get(2, 0)
    found = [k - (k + 1) * n1 / (n1 + 2 * n2) * seen.get(k + 1, 0) / seen[k] if seen.get(k) and n1 else 0.0 for k in (1, 2, 3)]
    return [d if 0 < d <= k else usual for d, k, usual in zip(found, (1, 2, 3), (0.5, 1.0, 1.5))]


def _discount(counts: DataFrame) -> Column:
    return F.element_at(F.array(*map(F.lit, discounts(counts))), F.least(F.col("n"), F.lit(3)).cast("int"))


def probabilities(counts: DataFrame, wanted: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, p) for each n-gram of ``wanted``: its last byte's probability after the bytes before it.

    ``counts`` has gram and n.  What the discounts free in a context goes to the next shorter n-grams,
    which are counted by the number of different bytes before them.
    """
    if not order:
        return wanted.select("gram", F.lit(1 / 256).alias("p"))
    shorter = F.col("gram").bitwiseAND(F.lit(256 ** (order - 1) - 1)).cast("int").alias("gram")
    less = _discount(counts)
    context = F.shiftright("gram", 8).alias("context")
    contexts = counts.groupBy(context).agg(F.sum("n").alias("total"), F.sum(less).alias("freed"))
    lower = probabilities(counts.select(shorter).groupBy("gram").agg(F.count("*").alias("n")), wanted.select(shorter).distinct(), order - 1)
    rows = (wanted.select("gram", context, shorter.alias("ending")).join(counts.select("gram", (F.col("n") - less).alias("kept")), "gram", "left")
            .join(contexts, "context", "left").join(lower.select(F.col("gram").alias("ending"), F.col("p").alias("lower")), "ending"))
    return rows.select("gram", (F.coalesce(F.col("kept") / F.col("total"), F.lit(0.0)) + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("lower")).alias("p"))


def split_hot(table: DataFrame, keys: int = HOT_KEYS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` with more than one part in ``keys`` of its weight, fewer than that many, and the others."""
    bound = (table.agg(F.sum("weight")).first()[0] or 0) / keys
    return table.filter(F.col("weight") > bound).drop("weight"), table.filter(F.col("weight") <= bound).drop("weight")


def look_up(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` joined to ``table`` (key, weight and values) by key, without the weight.

    Frequent keys are broadcast, so that no task gets all rows of one.  The others are joined by a shuffle.
    """
    hot, others = split_hot(table)
    return rows.join(F.broadcast(hot), "key").unionByName(rows.join(F.broadcast(hot.select("key")), "key", "left_anti").join(others.hint("merge"), "key"))


# A pair of words is one number: the first word's code in the upper half, the second word's in the lower.  A
# code is 31 bits of the word's hash and, in the last bit, the half of the documents that the pair is from.
_BOTH_HALVES = 1 << 32 | 1
_ANY_SECOND = 0xFFFFFFFE
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def split_letters(texts: pa.Array) -> pa.Array:
    """The runs of letters of each text in lower case, among empty words.

    Most other signs are ASCII and become spaces byte by byte, which costs far less than a search for them.
    """
    lower = pc.utf8_lower(texts.fill_null(""))
    _, ends, data = lower.buffers()
    if data:
        lower = pa.StringArray.from_buffers(len(lower), ends, pa.py_buffer(data.to_pybytes().translate(_LETTERS)), offset=lower.offset)
    return pc.split_pattern(pc.replace_substring_regex(lower, r"[^\x00-\x7F\p{L}]+", " "), " ")


def word_pairs(texts: pa.Array, other_half: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each two neighbouring words as one number, and which text they are from.  0 stands for either end of a text; blank text has none.

    A text's half is taken from the smallest hash of a pair, so near copies are nearly always in the same one.
    """
    lists = split_letters(texts)
    words = lists.flatten().dictionary_encode()
    different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    codes = np.fromiter(map(zlib.crc32, different), np.int64, len(different)) & _ANY_SECOND
    codes[different == b""] = -1
    codes = codes[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
    text_of = pc.list_parent_indices(lists).to_numpy()[codes >= 0]
    codes = codes[codes >= 0]
    read = np.zeros(len(codes) + len(texts) + 1, np.int64)  # a zero before, between and after the texts
    read[np.arange(len(codes)) + text_of + 1] = codes
    pairs = read[:-1] << 32 | read[1:]
    sizes = np.bincount(text_of, minlength=len(texts)) + 1
    mixed = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    halves = np.minimum.reduceat(mixed ^ mixed >> np.uint64(32), np.cumsum(sizes) - sizes).astype(np.int64) & 1 if len(texts) else sizes
    text_of = np.repeat(np.arange(len(texts)), sizes)
    marked = pairs | (halves ^ other_half)[text_of] * _BOTH_HALVES
    return marked[pairs != 0], text_of[pairs != 0]


def count_pairs(texts: DataFrame) -> DataFrame:
    """pair and n, how often the texts have it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(word_pairs(batch["text"])[0], return_counts=True))], ["pair", "n"])

    return texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def word_order(pairs: DataFrame, stored: Callable[[DataFrame, str], DataFrame], keep: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """key, weight and gain of all pairs of words and all first words, from rows of (pair, n).

    The gains of a pair and of its first word add up to the logarithm of how much likelier the second word is
    after the first than by itself.  An unknown pair has the first word's gain only, an unknown first word none.
    ``keep`` stores each part of the result, so that only one part is shuffled at a time.
    """
    less = _discount(pairs)
    first, second = F.col("pair").bitwiseOR(F.lit(_ANY_SECOND)), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    contexts = stored(pairs.groupBy(first.alias("key")).agg(F.sum("n").alias("weight"), F.sum(less).alias("freed")), "word-contexts")
    half = F.col("pair").bitwiseAND(F.lit(1))
    sizes = {r["half"]: r["count"] for r in pairs.groupBy(half.alias("half")).count().collect()} or {0: 1}
    kinds = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])
    parts = MODEL_PARTS if sum(sizes.values()) > GROUP_PAIRS else 1
    seconds = stored(pairs.groupBy(second.alias("key")).agg(F.count("*").alias("weight"))
                     .select("key", "weight", (F.col("weight") / kinds[F.col("key").bitwiseAND(F.lit(1))]).alias("alone")), "second-words")
    gain = F.log1p((F.col("n") - less) / (F.col("freed") * F.col("alone")))
    # Two decimals are enough for a sum over a text, and store well.
    done = [keep(contexts.select("key", "weight", F.round(F.ln(F.col("freed") / F.col("weight")), 2).cast("float").alias("gain")), parts)]
    for i in range(parts):
        known = look_up(pairs.filter(F.pmod("pair", F.lit(parts)) == i).withColumn("key", first), contexts).withColumn("key", second)
        done.append(keep(look_up(known, seconds).select(F.col("pair").alias("key"), F.col("n").alias("weight"), F.round(gain, 2).cast("float").alias("gain")), i))
    return reduce(DataFrame.union, done)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of 64-bit ``values``, cut at ``starts``: Spark moves them far faster than arrays."""
    ends = np.append(starts, len(values)).astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def gains_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """row and gain, from rows ordered by group: first its known pairs (key, gain), then packed pairs of texts (keys, rows)."""
    current, known, sums = None, [], None
    for batch in batches:
        groups = batch["slot"].to_numpy()
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(groups)]):
            if groups[start] != current:
                current, known, sums = groups[start], [], None
            part = batch.slice(start, end - start)
            n = part["keys"].null_count
            if n:
                known.append((part["key"][:n].to_numpy(), part["gain"][:n].to_numpy()))
            if n == len(part) or not known:
                continue
            if sums is None:
                keys, gains = map(np.concatenate, zip(*known))
                order = np.argsort(keys)
                sums = keys[order], gains[order]
            found, rows = (np.frombuffer(b"".join(part[name][n:].to_pylist()), np.int64) for name in ("keys", "rows"))
            at = np.minimum(np.searchsorted(sums[0], found), len(sums[0]) - 1)
            hit = sums[0][at] == found
            rows, places = np.unique(rows[hit], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(np.bincount(places, sums[1][at[hit]], len(rows)), pa.float64())], ["row", "gain"])


def order_gains(texts: DataFrame, passes: int = PASSES, frequent_pairs: int = FREQUENT_PAIRS, group_pairs: int = GROUP_PAIRS) -> DataFrame:
    """row and gain: the logarithm of how much likelier the text's words are in their order than each by itself.

    Each half of the documents is scored by the trusted text of the other half, so no document is compared with
    itself.  Rows that share ``row`` are summed.  The first pass looks up frequent pairs, without a shuffle; each of
    the ``passes`` that follow shuffles its part of the others, so that they never lie on disk all at once.  They travel
    packed, one row for each group of pairs and slice of the texts, which takes far less than a row for each pair.
    """
    with temporary_tables(texts.sparkSession) as stored:
        with temporary_tables(texts.sparkSession) as counted:
            model = word_order(counted(count_pairs(texts.filter("good")), "word-pairs"), counted, lambda part, i: stored(part, f"word-order-{i}"))
        hot, others = split_hot(model, frequent_pairs)
        rows = hot.orderBy("key").toArrow()
        likely = np.zeros(1 << 23, bool)  # most pairs are not frequent, and this tells it at once

        def bins(found: np.ndarray) -> np.ndarray:
            return (found.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(41)).view(np.int64)

        likely[bins(rows["key"].to_numpy())] = True
        frequent = texts.sparkSession.sparkContext.broadcast((rows["key"].to_numpy(), rows["gain"].to_numpy(), likely))
        slots = others.count() // group_pairs | 1  # odd, as all first words agree in their lower bits

        def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """All pairs and first words, and the text each is from."""
            pairs, text_of = word_pairs(batch["text"], other_half=True)
            return np.concatenate([pairs, pairs | _ANY_SECOND]), np.tile(text_of, 2)

        def places(found: np.ndarray) -> np.ndarray:
            """The place of each key among the frequent ones, -1 if it is not there."""
            known, _, likely = frequent.value
            result = np.full(len(found), -1)
            maybe = np.flatnonzero(likely[bins(found)])
            if len(maybe):
                maybe = maybe[np.argsort(found[maybe])]  # neighbours are then found in the same part of the table
                at = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
                result[maybe] = np.where(known[at] == found[maybe], at, -1)
            return result

        def add_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found, text_of = keys(batch)
                at = places(found)
                gains = np.bincount(text_of[at >= 0], frequent.value[1][at[at >= 0]], batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(gains, pa.float64())], ["row", "gain"])

        def rare(part: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
            def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in slices(batches):
                    found, text_of = keys(batch)
                    slot = found % slots
                    mine = np.flatnonzero(slot % passes == part)
                    mine = mine[places(found[mine]) < 0]
                    mine = mine[np.argsort(slot[mine], kind="stable")]
                    different, starts = np.unique(slot[mine], return_index=True)
                    packed = [_packed(values, starts) for values in (found[mine], batch["row"].to_numpy()[text_of[mine]])]
                    yield pa.RecordBatch.from_arrays([pa.array(different, pa.int64()), *packed], ["slot", "keys", "rows"])
            return run

        texts = texts.select("row", "text")
        parts = [stored(texts.mapInArrow(add_frequent, "row long, gain double"), "frequent-gains")]
        for i in range(min(passes, slots)):
            known = others.withColumn("slot", F.pmod("key", F.lit(slots))).filter(F.col("slot") % passes == i)
            both = known.unionByName(texts.mapInArrow(rare(i), "slot long, keys binary, rows binary"), allowMissingColumns=True)
            ordered = both.repartition("slot").sortWithinPartitions("slot", F.col("keys").isNotNull())
            parts.append(stored(ordered.mapInArrow(gains_by_group, "row long, gain double").groupBy("row").agg(F.sum("gain").alias("gain")), f"rare-gains-{i}"))
        return saved(reduce(DataFrame.union, parts).groupBy("row").agg(F.sum("gain").alias("gain")), "order-gains")


def _words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different runs of letters in lower case; which of them each word of the texts is; and which text it is from.

    A text that does not begin, or end, with a letter has an empty word there.
    """
    lists = split_letters(texts)
    words = lists.flatten().dictionary_encode()
    text_of = pc.list_parent_indices(lists).to_numpy()
    different = words.dictionary.cast(pa.binary()).to_pylist()
    which = words.indices.to_numpy()
    edge = np.diff(text_of, prepend=-1) != 0
    edge |= np.diff(text_of, append=-1) != 0
    keep = edge | (np.array([word != b"" for word in different], bool)[which] if different else edge)
    return different, which[keep], text_of[keep]


def abuse_marks(documents: DataFrame, trusted: DataFrame, abusive: DataFrame, min_documents: int = 5, odds: int = 3) -> DataFrame:
    """Words found in at least ``min_documents`` abusive documents and in ``odds`` times as many of them as of the trusted ones, by number and by share.

    Near copies count as one document, so that text which is spread in many copies adds no evidence.
    """
    labels = abusive.select(F.col("doc_id").alias("known_id"), F.lit(1).alias("bad")).union(trusted.select("doc_id", F.lit(0))).dropna().distinct()
    documents = documents.select("doc_id", "text")
    known = documents.join(small(labels.select("known_id").distinct()), F.col("doc_id") == F.col("known_id"), "left_semi")
    copies = find_near_duplicates(known.select("doc_id", "text")).groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n_rows"))
    firsts = saved(copies.join(small(labels), F.col("doc_id") == F.col("known_id")).groupBy("bad", "component_id")
                   .agg(F.min(F.struct("known_id", "n_rows")).alias("first")).select("bad", "first.*"), "labelled-texts")
    n = {r["bad"]: r["count"] for r in firsts.groupBy("bad").count().collect()}

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            different, which, text_of = _words(batch["text"])
            text_of, which = np.divmod(np.unique(text_of * len(different) + which), max(len(different), 1))
            bad, share = batch["bad"].to_numpy() == 1, 1 / batch["n_rows"].to_numpy()
            sums = [pa.array(np.bincount(which, (share * of)[text_of], len(different)), pa.float64()) for of in (bad, ~bad)]
            yield pa.RecordBatch.from_arrays([pa.array(different, pa.binary()).cast(pa.string()), *sums], ["word", "n_bad", "n_good"])

    counts = (documents.join(small(firsts), F.col("doc_id") == F.col("known_id")).select("bad", "n_rows", F.col("text").cast("string").alias("text"))
              .mapInArrow(count_words, "word string, n_bad double, n_good double").filter("word != ''")
              .groupBy("word").agg(*(F.round(F.sum(c), 6).alias(c) for c in ("n_bad", "n_good"))))
    return counts.filter((F.col("n_bad") >= min_documents) & (F.col("n_bad") >= odds * F.col("n_good"))
                         & (F.col("n_bad") * n.get(0, 0) >= odds * F.col("n_good") * n.get(1, 0))).select("word")


def abuse_shares(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """of_doc and abuse, the share of ``marks`` among the words, for each doc_id whose text has any."""
    bins = np.zeros(MARK_BINS, bool)  # most words share none with a mark and need no join
    bins[[r["bin"] for r in marks.select((F.crc32("word") % MARK_BINS).alias("bin")).distinct().collect()]] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            different, which, text_of = _words(batch["text"])
            n_words = np.bincount(text_of, minlength=batch.num_rows)
            maybe = bins[np.fromiter(map(zlib.crc32, different), np.int64, len(different)) % MARK_BINS][which]
            at = text_of[maybe]
            words = pa.array(different, pa.binary()).cast(pa.string()).take(pa.array(which[maybe]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at)), pa.array(n_words[at]), words], ["doc_id", "n_words", "word"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    words = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {id_type}, n_words long, word string")
    return (words.join(small(marks), "word").groupBy(F.col("doc_id").alias("of_doc"))
            .agg((F.count("*") / F.max("n_words")).alias("abuse")).filter("of_doc is not null"))


def score_quality(documents: DataFrame, trusted: DataFrame, abusive: DataFrame | None = None, order: int = ORDER, quantile: float = QUANTILE,
                  margin: float = MARGIN, tolerance: float = TOLERANCE, abuse_share: float = ABUSE_SHARE) -> DataFrame:
    """doc_id, lang, perplexity, excess, limit, abuse and accepted of every row of ``documents`` (doc_id, lang, text).

    ``trusted`` names the doc_ids of good documents, all of which train the model.  ``excess`` is how far
    the mean surprise is above that of the language's trusted text, raised by ``tolerance``, times the
    root of the length, as short texts vary more.  The limit is ``margin`` times the ``quantile`` of the trusted documents' excess in that language.
    These columns are about spelling; the surprise at the words' order has a limit of its own, found alike.
    A null language is one of its own.  A language without trusted text has no limit, and all of it is
    accepted.  Null and blank texts are read as an end sign only.  Repeated rows are scored each.

    ``abusive`` names the doc_ids of known abusive documents.  ``abuse`` is the share of words that mark such
    documents, and those with ``abuse_share`` or more are not accepted.  It is 0 without ``abusive`` and in
    rows without doc_id; of rows that share a doc_id all marked words count.
    """
    good = small(trusted.select(F.col("doc_id").alias("good_id")).dropna().distinct())
    columns = [F.col("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("lang", "text"))]
    texts = (documents.select(*columns).join(good, F.col("doc_id") == F.col("good_id"), "left")
             .select("doc_id", "lang", "text", F.xxhash64("doc_id", "lang", "text").alias("row"), F.col("good_id").isNotNull().alias("good")))
    with temporary_tables(documents.sparkSession) as stored:
        grams = stored(count_ngrams(texts, order), "ngram-counts")
        model = stored(probabilities(grams.dropna(), grams.select("gram"), order), "ngram-probabilities")
        spelled = stored(spelling(texts, model, order), "spelling")
        gains = order_gains(texts).join(spelled.groupBy("row").agg(F.count("*").alias("copies")), "row")
        scored = saved(spelled.join(gains, "row", "left").withColumn("ordered", F.col("surprise") - F.coalesce(F.col("gain") / F.col("copies"), F.lit(0.0)))
                       .select("doc_id", "lang", "length", "good", "surprise", "ordered"), "quality-scores")

    def excess(mean: Column, surprise: str = "surprise") -> Column:
        return (F.col(surprise) / F.col("length") - mean) * F.sqrt("length")

    usual = scored.filter("good").groupBy("lang").agg((F.sum("surprise") / F.sum("length") * (1 + tolerance)).alias("mean"),
                                                         (F.sum("ordered") / F.sum("length") * (1 + tolerance)).alias("ordered_mean"))
    spread = (scored.filter("good").join(_named(usual), F.col("lang").eqNullSafe(F.col("of_lang")))
              .groupBy("lang", "mean", "ordered_mean").agg((F.percentile_approx(excess(F.col("ordered_mean"), "ordered"), quantile, 10_000) * margin).alias("ordered_limit"), (F.percentile_approx(excess(F.col("mean")), quantile, 10_000) * margin).alias("limit")))
    rows = scored.join(_named(spread), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    if abusive is None:
        rows = rows.withColumn("abuse", F.lit(0.0))
    else:
        marks = saved(abuse_marks(documents, trusted, abusive), "abuse-marks")
        shares = saved(abuse_shares(documents, marks), "abuse-shares")
        rows = rows.join(small(shares), F.col("doc_id") == F.col("of_doc"), "left").withColumn("abuse", F.coalesce("abuse", F.lit(0.0)))
    fluent = F.col("limit").isNull() | (excess(F.col("mean")) <= F.greatest("limit", F.lit(0.0)))
    fluent &= F.col("limit").isNull() | (excess(F.col("ordered_mean"), "ordered") <= F.greatest("ordered_limit", F.lit(0.0)))
    return rows.select("doc_id", "lang", F.exp(F.col("surprise") / F.col("length")).alias("perplexity"), excess(F.col("mean")).alias("excess"), "limit",
                       "abuse", (fluent & (F.col("abuse") < abuse_share)).alias("accepted"))


def _named(by_language: DataFrame) -> DataFrame:
    return small(by_language.withColumnRenamed("lang", "of_lang"))


def keep_good(documents: DataFrame, trusted: DataFrame, abusive: DataFrame | None = None, **score) -> DataFrame:
    """``documents`` without those that ``score_quality`` rejects; rows that share a doc_id go if one of them does."""
    return without_ids(documents, score_quality(documents, trusted, abusive, **score).filter("not accepted").select("doc_id"))

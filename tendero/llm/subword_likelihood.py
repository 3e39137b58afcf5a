"""Document probabilities under a subword model, over all ways to cut the text into pieces.

A word is drawn either whole, from the words seen in training, or as a
sequence of vocabulary pieces.  Its probability sums over the whole word and
all cuts into pieces.  Absolute discounting says how much of the probability
goes to new words: what is taken off each seen word's count.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.storage import saved
from tendero.llm.token_files import pack, unpack

#: Added to every piece's count, so that pieces the corpus lacks keep some probability.
PRIOR = 0.1
#: Different words whose lattices one task works out.
WORDS_IN_TASK = 50_000
_SPACE = "▁"


class Lattice:
    """Log-probabilities of words: the sum over all cuts into pieces of the product of the pieces' probabilities."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = {p: v for p, v in pieces.items() if not (len(p) == 6 and p.startswith("<0x"))}
        self.bytes = [pieces.get(f"<0x{b:02X}>", -math.inf) for b in range(256)]
        self.longest = max(map(len, self.pieces), default=1)

    def score(self, word: str) -> float:
        """Natural logarithm of the probability of spelling ``word`` after a space, its stop not included.

        ``ahead[i]`` is that of the first ``i`` characters.  A character that
        is no piece itself is spelt in bytes.
        """
        text, find, exp = _SPACE + word, self.pieces.get, math.exp
        ahead = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                p = find(text[start:end])
                if p is not None:
                    ways.append(ahead[start] + p)
            if text[end - 1] not in self.pieces:
                ways.append(ahead[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode()))
            top = max(ways)
            ahead.append(top if len(ways) == 1 or top == -math.inf else top + math.log(sum([exp(w - top) for w in ways])))
        return ahead[-1]


def _counted(docs: DataFrame) -> DataFrame:
    """Word counts of ``docs`` in two kinds of rows, written in one pass.

    Each batch of documents has its own word list: rows with ``word``, its
    ``place`` in the list, and ``n``, its count in the batch's training
    documents.  The other rows are the documents, with their words as places
    and counts.  The lists are far shorter than all documents' words.
    """
    def count(batches):
        from pyspark import TaskContext
        batch_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            places: dict[bytes, int] = {}
            learnt, uses, tokens = Counter(), [], []
            for text, held in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist()):
                found = Counter((text or b"").lower().split())
                if not held:
                    learnt.update(found)
                own = np.array([(places.setdefault(w, len(places)), n) for w, n in found.items()], np.int64).reshape(-1, 2)
                own = own[np.argsort(own[:, 0])]
                own[1:, 0] -= own[:-1, 0].copy()
                control, data = pack(own.T.ravel())
                uses.append(len(own).to_bytes(4, "little") + control + data)
                tokens.append(int(own[:, 1].sum()))
            n, none = len(places), len(batch)
            for i in range(0, n, 50_000):
                words = list(places)[i:i + 50_000]
                yield pa.RecordBatch.from_pydict({
                    "batch": [batch_id] * len(words), "word": words, "place": range(i, i + len(words)), "n": [learnt[w] for w in words],
                    "doc_id": pa.nulls(len(words), pa.int64()), "held_out": pa.nulls(len(words), pa.bool_()),
                    "tokens": pa.nulls(len(words), pa.int64()), "uses": pa.nulls(len(words), pa.binary())}, schema)
            yield pa.RecordBatch.from_pydict({
                "batch": [batch_id] * none, "word": pa.nulls(none, pa.binary()), "place": pa.nulls(none, pa.int32()),
                "n": pa.nulls(none, pa.int64()), "doc_id": batch["doc_id"], "held_out": batch["held_out"], "tokens": tokens,
                "uses": uses}, schema)
            batch_id += 1

    schema = pa.schema([("batch", pa.int64()), ("word", pa.binary()), ("place", pa.int32()), ("n", pa.int64()), ("doc_id", pa.int64()),
                        ("held_out", pa.bool_()), ("tokens", pa.int64()), ("uses", pa.binary())])
    return saved(docs.mapInArrow(count, "batch long, word binary, place int, n long, doc_id long, held_out boolean, "
                                        "tokens long, uses binary"), "word-counts")


def _piece_counts(words: DataFrame, model: str) -> np.ndarray:
    """How many distinct training words have each piece, cut as the vocabulary's own merges do.

    Distinct words count once each, since the pieces' task is to spell new words.
    """
    def count(batches):
        from sentencepiece import SentencePieceProcessor
        cutter = SentencePieceProcessor(model_file=model)
        total = np.zeros(cutter.get_piece_size(), np.float64)
        for batch in batches:
            cut = cutter.encode([w.decode() for w in batch["word"].to_pylist()], num_threads=1)
            lengths = np.fromiter(map(len, cut), np.int64, len(cut))
            total += np.bincount(np.fromiter((i for c in cut for i in c), np.int64, lengths.sum()), minlength=len(total))
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_pydict({"piece": used, "n": total[used].astype(np.int64)})

    from sentencepiece import SentencePieceProcessor
    counts = np.zeros(SentencePieceProcessor(model_file=model).get_piece_size())
    summed = words.where("n > 0").select("word").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    for piece, n in summed.collect():  # no more rows than the vocabulary has
        counts[piece] = n
    return counts


def score_documents(docs: DataFrame, model: str, folds: int = 7, fold: int = 2) -> DataFrame:
    """Log10 probabilities of all ``docs`` under a subword model and under a plain word model.

    A text is its words, ASCII capitals lowered, and an end.  ``model`` is a
    sentencepiece vocabulary; words and pieces get their probabilities from
    the training documents, which are those whose id's CRC-32 does not fall
    in ``fold`` of ``folds``.  ``score`` sums over all cuts of the text.  No
    piece spans words, so a text's probability is the product of its words',
    and each distinct word is worked out once.
    ``base_score`` is an add-one word model of the same documents.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, a row for each row of ``docs``.  A null text is empty and has
    its end alone; a row without id is a training document.
    """
    from sentencepiece import SentencePieceProcessor
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
    counted = _counted(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), held.alias("held_out")))
    lists, texts = counted.where("word is not null"), counted.where("uses is not null")
    words = saved(lists.groupBy("word").agg(F.sum("n").alias("n")), "words")
    times = lambda n: F.count_if(F.col("n") == n)
    tokens, seen, once, twice, different = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), times(1), times(2), F.count(F.lit(1))).first()
    # Words cost the same time wherever they stand, so tasks are cut by their number, not by bytes.
    words = words.repartition(-(-different // WORDS_IN_TASK) or 1, "word")
    ends = texts.where("not held_out").count()
    tokens += ends
    below = math.log10(tokens + seen + (ends > 0) + 1)
    # One count each is set aside for an end and for a new word, if training had none.
    discount, everything = once / (once + 2 * twice) if once else 0.5, tokens + 2
    novel = math.log((discount * seen + 1) / everything)

    counts = _piece_counts(words, model)
    cutter = SentencePieceProcessor(model_file=model)
    total = math.log(counts.sum() + seen + PRIOR * (len(counts) + 1))
    usable = [i for i in range(len(counts)) if not (cutter.is_control(i) or cutter.is_unknown(i))]
    pieces = {cutter.id_to_piece(i): math.log(counts[i] + PRIOR) - total for i in usable}
    stop = math.log(seen + PRIOR) - total
    end_score, end_base = math.log10((ends + 1) / everything), math.log10(ends + 1) - below
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # the vocabulary

    @F.arrow_udf("double")
    def log10_probability(found: pa.Array, n: pa.Array) -> pa.Array:
        lattice = Lattice(shared.value)
        spelt = np.array([lattice.score(w.decode()) for w in found.to_pylist()]) + stop + novel
        whole = np.maximum(n.to_numpy() - discount, 1e-300) / everything
        return pa.array(np.logaddexp(np.log(whole), spelt) / math.log(10))

    def add_up(texts: pa.Table, values: pa.Table) -> pa.Table:
        n, score = np.zeros(len(values), np.int64), np.zeros(len(values))
        n[values["place"].to_numpy()] = values["n"].to_numpy()
        score[values["place"].to_numpy()] = values["score"].to_numpy()
        base, rows = np.log10(n + 1) - below, []
        for uses in texts["uses"].to_pylist():
            size = int.from_bytes(uses[:4], "little")
            split = 4 + -(-2 * size // 4)
            both = unpack(np.frombuffer(uses[4:split], np.uint8), np.frombuffer(uses[split:], np.uint8), 2 * size)
            places, times = np.cumsum(both[:size], dtype=np.int64), both[size:].astype(np.int64)
            rows.append((int(times[n[places] > 0].sum()) + (ends > 0), float(times @ base[places]) + end_base,
                         float(times @ score[places]) + end_score))
        known, base_score, full = zip(*rows) if rows else ((), (), ())
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"],
                         "n_tokens": pa.array((texts["tokens"].to_numpy() + 1), pa.int64()), "n_known": pa.array(known, pa.int64()),
                         "train_tokens": pa.array([tokens] * len(texts), pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": pa.array(full, pa.float64())})

    scored = words.withColumn("score", log10_probability("word", "n"))
    values = lists.select("batch", "place", "word").join(scored, "word").select(
        F.col("batch").alias("of_batch"), "place", "n", "score")
    return (texts.select("batch", "doc_id", "held_out", "tokens", "uses").groupBy("batch").cogroup(values.groupBy("of_batch"))
                 .applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                       "base_score double, score double"))

"""Token counts from a compiled finite-state transducer, without building the tokens.

Byte-pair encoding can be read left to right: the last token of each prefix is the one
vocabulary entry whose pairing with the last token before it is stable under the merges.
What later bytes can still change is only the part of the word that begins some longer
vocabulary entry, so a state holds just that part: for each open start its place in the
vocabulary trie, the last token before it and how many tokens lie between. Each transition
carries the change in the number of tokens emitted. States are compiled when first reached.

Text can therefore be counted in pieces. A piece is a map from the state it is entered in to the
state it is left in and the tokens emitted on the way. Maps of neighbouring pieces compose, in any
grouping, so a prefix scan over them gives the counts up to every cut. White space puts the
transducer back into its start state: the map of a run between white space is one (exit state,
count) pair, remembered for frequent runs, and scanning these is a running sum over all runs of a
batch, read at the ends of the texts. Long runs are cut anywhere, and their pieces' maps composed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.bpe import merge_symbols
from fxspark.llm.vocabulary import WHITE_SPACE, RecentValues, byte_characters, parsed, tokenizer_text

#: Bytes of each generation of the memo of counted runs.
MEMO = 80 << 20
#: Symbols of a piece of a long run.
PIECE = 4096
#: Words of this vocabulary: contractions, letters, single digits, runs of other signs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class PieceMap:
    """The state and count that a piece of a run leads to from any state.

    The way from the start state is kept. The last token of a text soon doesn't depend on how it
    began, so a way from another state is followed only until it meets that one.
    """

    def __init__(self, own: CountingTransducer, symbols: list[int]):
        self.own, self.symbols, self.way = own, symbols, []
        state = total = 0
        for symbol in symbols:
            state, change = own.step(state, symbol)
            total += change
            self.way.append((state, total))

    def __call__(self, entered: int) -> tuple[int, int]:
        exit_state, whole = self.way[-1]
        if not entered:
            return exit_state, whole
        state, total = entered, 0
        for symbol, (met, before) in zip(self.symbols, self.way):
            state, change = self.own.step(state, symbol)
            total += change
            if state == met:
                return exit_state, total + whole - before
        return state, total


def composed(first: Callable, second: Callable) -> Callable:
    """The map of two neighbouring pieces together."""
    def both(entered: int) -> tuple[int, int]:
        state, count = first(entered)
        state, more = second(state)
        return state, count + more

    return both


def prefix_scan(maps: list[Callable]) -> list[Callable]:
    """The maps of all prefixes of neighbouring pieces, in rounds that double their reach."""
    reach = 1
    while reach < len(maps):
        maps = [m if i < reach else composed(maps[i - reach], m) for i, m in enumerate(maps)]
        reach *= 2
    return maps


class CountingTransducer:
    """Counts the BPE tokens of lower-case words that end in a word-end mark."""

    def __init__(self, spec: str, most_states: int = 200_000):
        content = parsed(spec)
        model = content["model"]
        vocabulary, mark = model["vocab"], model["end_of_word_suffix"]
        pairs = (p if isinstance(p, list) else p.split(" ") for p in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.special = [t["content"] for t in content["added_tokens"]]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.most_states = most_states
        #: A symbol is a byte, or 256 more where it ends the word.
        self.unit = [vocabulary[c] for c in characters] + [vocabulary[c + mark] for c in characters]
        self.trie, self.token_at, self.symbols = [{}], [None], {}
        for token, i in vocabulary.items():
            ends = token.endswith(mark) and len(token) > len(mark)
            path = [byte_of[c] for c in (token[:-len(mark)] if ends else token)]
            path[-1] += 256 * ends
            own = [self.unit[s] for s in path]
            if merge_symbols(own[:], self.merges) != [i]:
                continue
            self.symbols[i] = own
            node = 0
            for s in path:
                if s not in self.trie[node]:
                    self.trie[node][s] = len(self.trie)
                    self.trie.append({})
                    self.token_at.append(None)
                node = self.trie[node][s]
            self.token_at[node] = i
        self.stable = RecentValues(self._stable, MEMO // 2)
        self._reset()
        split = WORDS.replace(r"\s", WHITE_SPACE)
        self.words = regex.compile(split).findall
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.chunks = re.compile(f"[^{WHITE_SPACE}]+").findall
        self.of_chunk = RecentValues(self._chunk, MEMO)

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self.ids, self.states, self.steps = {start: 0}, [start], [{}]

    def _stable(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens side by side stay as they are under the merges."""
        return merge_symbols(self.symbols[pair[0]] + self.symbols[pair[1]], self.merges) == list(pair)

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The transition of ``state`` on ``symbol``: next state and change in the count."""
        opened, last, change = [], None, 0
        for node, before, behind in self.states[state]:
            child = self.trie[node].get(symbol)
            if child is None:
                continue
            token = self.token_at[child]
            if last is None and token is not None and (before < 0 or self.stable[before, token]):
                last, change = token, behind + 1
            if self.trie[child]:
                opened.append((child, before, behind))
        following = tuple((node, before, behind - change) for node, before, behind in opened) + ((0, last, 0),)
        if following not in self.ids:
            self.ids[following] = len(self.states)
            self.states.append(following)
            self.steps.append({})
        self.steps[state][symbol] = step = (self.ids[following], change)
        return step

    def count_word(self, word: str) -> int:
        """Number of tokens of one word."""
        if len(self.states) > self.most_states:
            self._reset()
        path = bytearray(word.encode())
        state = total = 0
        steps = self.steps
        for symbol in path[:-1]:
            state, change = steps[state].get(symbol) or self._compile(state, symbol)
            total += change
        return total + (steps[state].get(path[-1] + 256) or self._compile(state, path[-1] + 256))[1]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change in the count; the end of a word leads back to the start state."""
        following, change = self.steps[state].get(symbol) or self._compile(state, symbol)
        return (0 if symbol > 255 else following), change

    def count_pieces(self, words: list[str], size: int) -> int:
        """Tokens of a run of words, from the maps of pieces of ``size`` symbols."""
        if len(self.states) > self.most_states:
            self._reset()
        symbols = []
        for word in words:
            symbols += word.encode()
            symbols[-1] += 256
        maps = [PieceMap(self, symbols[i:i + size]) for i in range(0, len(symbols), size)]
        return prefix_scan(maps)[-1](0)[1] if maps else 0

    def _chunk(self, chunk: str) -> int:
        """Tokens of a run without white space; special strings in it count once."""
        if any(s in chunk for s in self.special):
            return sum(1 if part in self.special else self._plain(part) for part in self.split_special.split(chunk))
        return self._plain(chunk)

    def _plain(self, chunk: str) -> int:
        # Lower case by character: a capital sigma has one small form, wherever it stands.
        lower = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        words = self.words(lower)
        return self.count_pieces(words, PIECE) if len(lower) > PIECE else sum(map(self.count_word, words))


@lru_cache(maxsize=2)
def transducer(spec: str) -> CountingTransducer:
    """One transducer per tokenizer file and Python worker."""
    return CountingTransducer(spec)


def count_tokens(spark: SparkSession, text: Column | str, spec: str) -> Column:
    """Number of tokens (long) of a string column; 0 for null and empty texts."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        own = transducer(shared.value)
        emitted, ends = [], [0]
        for text in texts:
            emitted.extend(map(own.of_chunk.__getitem__, own.chunks(text.as_py() or "")))
            ends.append(len(emitted))
        scan = np.concatenate(([0], np.cumsum(np.array(emitted, np.int64))))
        return pa.array(np.diff(scan[ends]))

    return counts(text)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = documents.withColumn("n_tokens", count_tokens(spark, "text", tokenizer_text("word_bpe_49k.json")))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))

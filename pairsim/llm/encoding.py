"""Token ids of whole texts, as the tokenizers library gives them.

Corpora repeat most of their words, and no tokenizer with a word-like split
merges across the start of white space or from a letter to a sign. So a text is
cut there, every distinct segment is encoded once by the library, and its ids are kept as bytes. Whether a
tokenizer can be cut so is tried on probe texts; otherwise whole texts are encoded.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

from pairsim.llm.transducer import SPACE
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: Signs that end a run of letters and are part of no special string.
SIGN = '.,;:!?&%$#*()"'
#: Latin letters that stay letters when a tokenizer composes or lower-cases them.
LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017e"
#: White space with what follows it, cut again where a sign follows a letter.
SEGMENT = re.compile(
    f"[{SPACE}]*(?:[^{SPACE}{SIGN}]+|[{SIGN}]+[^{SPACE}{SIGN}]*)(?:(?<![{LETTER}])[{SIGN}]+[^{SPACE}{SIGN}]*)*|[{SPACE}]+"
)
PROBES = ("one  two\n\nthree", " It's 12,5 %\t\n x", "ça va　bien \xa0 é", "a\n b \n", "\n\n\nlast line ")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer file on the driver and send it to the executors.

    Its size is that of the vocabulary, whatever the corpus. The value is a
    dict that each Python worker also uses to keep what it has compiled.
    """
    from tokenizers import Tokenizer

    return spark.sparkContext.broadcast({"tokenizer": Tokenizer.from_file(path)})


class Segments(dict):
    """The ids of each segment met so far; new ones are encoded on first use."""

    def __init__(self, ids: Callable[[str], bytes]):
        self.ids = ids

    def __missing__(self, segment: str) -> bytes:
        found = self[segment] = self.ids(segment)
        return found


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    ``max_segments`` bounds the memory of kept segments between texts; a full memory is emptied.
    """

    def __init__(self, tokenizer, max_segments: int = 1_000_000):
        self.tokenizer = tokenizer
        self.max_segments = max_segments
        self.known = Segments(self.ids)
        self.whole = any(self.ids(p) != b"".join(self.ids(s) for s in SEGMENT.findall(p)) for p in PROBES)

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if self.whole:
            return self.ids(text)
        if len(self.known) > self.max_segments:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, SEGMENT.findall(text)))


def worker_encoder(shared: Broadcast) -> TextEncoder:
    """This worker's encoder for a shared tokenizer, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = shared.value
    if "encoder" not in kept:
        kept["encoder"] = TextEncoder(kept["tokenizer"])
    return kept["encoder"]

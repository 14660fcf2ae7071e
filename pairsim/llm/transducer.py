"""A finite-state counter of byte-pair tokens, compiled from a tokenizer file.

The machine reads a text character by character. Each transition carries the
change in the number of tokens, so that after any prefix the running sum equals
the number of tokens of that prefix. Its states hold only what later characters
can still change:

* the kind of piece being read (letters, digits, other signs, white space or the
  start of a contraction), and
* for the piece, the last characters that may still grow into a longer token,
  with the last token and the relative count at each of those positions.

Byte-pair merging is decided by neighbours alone: a sequence of tokens is the
tokenizer's own exactly if merging the text of every two neighbours gives these
two tokens back. So a new character closes the one token that is compatible with
the last token before it. There are finitely many such states; they are
compiled when first reached and kept for later texts.
"""

from __future__ import annotations

import re
import sys

from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: White space as the byte-level split pattern understands it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A piece always ends where white space follows another character.
BREAK = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

LETTER, DIGIT, OTHER, BLANK, QUOTE, HALF, FRESH = range(7)
#: Endings that the split pattern keeps together with their apostrophe.
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = {"r": "e", "v": "e", "l": "l"}


class State(dict):
    """Maps a character to the next state; ``gain`` is the change in tokens on arrival."""

    __slots__ = ("gain", "key", "machine")

    def __missing__(self, ch: str) -> "State":
        target = self.machine.step(self.key, ch)
        self[ch] = target
        return target


class TokenCounter:
    """Counts tokens of texts for one byte-level BPE tokenizer.

    ``max_states`` bounds the memory: a full table is dropped between texts and
    compiled anew, which costs time but changes no count.
    """

    def __init__(self, tokenizer, max_states: int = 1_000_000):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.max_states = max_states
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.specials = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.vocab = set(tokenizer.get_vocab(with_added_tokens=False))
        self.prefixes = {t[:i] for t in self.vocab for i in range(1, len(t))}
        self.kinds: dict[str, int] = {}
        self.spelled: dict[str, str] = {}
        self.pairs: dict[tuple, bool] = {}
        self.states: dict[tuple, State] = {}
        self.empty = ("", (None,), (0,))
        self.start = self.state(0, (FRESH,))

    # -- the byte-pair part: (open suffix, last token at each position, counts relative to now)

    def fits(self, left: str | None, token: str) -> bool:
        """Whether ``token`` can follow ``left`` (None: the start of the piece)."""
        known = self.pairs.get((left, token))
        if known is None:
            want = [token] if left is None else [left, token]
            known = self.pairs[left, token] = [t.value for t in self.model.tokenize("".join(want))] == want
        return known

    def grow(self, bpe: tuple, ch: str) -> tuple[int, tuple]:
        """Read one character of a piece; returns the change in tokens and the new state."""
        gain = 0
        for b in self.spell(ch):
            suffix, last, counts = bpe
            text = suffix + b
            for i, left in enumerate(last):
                token = text[i:]
                if token in self.vocab and self.fits(left, token):
                    break
            else:
                raise ValueError(f"no token ends with {b!r}")
            more = counts[i] + 1
            first = next((k for k in range(len(text)) if text[k:] in self.prefixes), len(text))
            bpe = (text[first:], (*last[first:], token), (*(c - more for c in counts[first:]), 0))
            gain += more
        return gain, bpe

    def spell(self, ch: str) -> str:
        """The vocabulary's signs for the UTF-8 bytes of a character."""
        if ch not in self.spelled:
            self.spelled[ch] = "".join(piece for piece, _ in self.split(ch))
        return self.spelled[ch]

    def kind(self, ch: str) -> int:
        """The character's class, asked of the tokenizer's own split pattern."""
        if ch not in self.kinds:
            self.kinds[ch] = next((k for k, like in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")) if len(self.split(like + ch)) == 1), BLANK)
        return self.kinds[ch]

    # -- the split into pieces

    def state(self, gain: int, key: tuple) -> State:
        full = (gain, *key)
        if full not in self.states:
            new = State()
            new.gain, new.key, new.machine = gain, key, self
            self.states[full] = new
        return self.states[full]

    def begin(self, ch: str, before: int = 0, led_by: str = "") -> State:
        """Start a piece with ``ch``, perhaps led by a space; ``before`` is added to the change."""
        kind, bpe, gain = self.kind(ch), self.empty, before
        for c in led_by + ch:
            more, bpe = self.grow(bpe, c)
            gain += more
        if kind == BLANK:
            return self.state(gain, (BLANK, bpe, ch, before - gain))
        return self.state(gain, (QUOTE if ch == "'" and not led_by else kind, bpe))

    def tokens(self, piece: str) -> int:
        bpe, n = self.empty, 0
        for c in piece:
            more, bpe = self.grow(bpe, c)
            n += more
        return n

    def step(self, key: tuple, ch: str) -> State:
        mode, kind = key[0], self.kind(ch)
        if mode == FRESH:
            return self.begin(ch)
        if mode == BLANK:
            _, bpe, last, back = key
            if kind == BLANK:
                gain, bpe = self.grow(bpe, ch)
                return self.state(gain, (BLANK, bpe, ch, -gain))
            # The run ends: its last character leads the next piece or stands alone.
            if last == " ":
                return self.begin(ch, back, " ")
            return self.begin(ch, back + self.tokens(last))
        if mode == QUOTE:
            if ch in SHORT_ENDINGS:
                return self.state(self.tokens("'" + ch) - self.tokens("'"), (FRESH,))
            if ch in LONG_ENDINGS:
                return self.state(self.tokens(ch), (HALF, self.grow(self.empty, ch)[1], ch))
            mode = OTHER
        if mode == HALF:
            first = key[2]
            if ch == LONG_ENDINGS[first]:
                return self.state(self.tokens(f"'{first}{ch}") - self.tokens("'") - self.tokens(first), (FRESH,))
            mode = LETTER
        if kind == mode:
            gain, bpe = self.grow(key[1], ch)
            return self.state(gain, (mode, bpe))
        return self.begin(ch)

    # -- chunks

    def run(self, text: str) -> int:
        """Tokens of a text without special strings, read from the start state."""
        state, n = self.start, 0
        for ch in text:
            state = state[ch]
            n += state.gain
        return n

    def chunk_map(self, chunk: str) -> tuple[str, int, str] | tuple[str]:
        """What a chunk does to the machine, whatever state it is entered in.

        From the first break on, the machine no longer depends on how it was
        entered. So the map is the text before the first break, the tokens up
        to the last break and the text after it, or the whole chunk if it has
        no break.
        """
        first = BREAK.search(chunk)
        if not first:
            return (chunk,)
        cut = first.start()
        last = cut
        for size in (256, len(chunk)):
            if found := [m.start() for m in BREAK.finditer(chunk, max(cut, len(chunk) - size))]:
                last = found[-1]
                break
        return (chunk[:cut], self.run(chunk[cut:last]), chunk[last:])

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks; associative."""
        if len(a) == 1:
            return (a[0] + b[0], *b[1:])
        if len(b) == 1:
            return (a[0], a[1], a[2] + b[0])
        return (a[0], a[1] + self.run(a[2] + b[0]) + b[1], b[2])

    def count(self, text: str, chunk_chars: int = 1 << 16) -> int:
        """Tokens of a whole text: chunk maps, composed pairwise as in a prefix scan."""
        if len(self.states) > self.max_states:
            self.states.clear()
            self.start = self.state(0, (FRESH,))
        total, at = 0, 0
        for m in self.specials.finditer(text) if self.specials else ():
            total, at = total + self.count_plain(text[at : m.start()], chunk_chars) + 1, m.end()
        return total + self.count_plain(text[at:] if at else text, chunk_chars)

    def count_plain(self, text: str, chunk_chars: int) -> int:
        if len(text) <= chunk_chars:
            return self.run(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self.run(whole[0]) + (whole[1] + self.run(whole[2]) if len(whole) == 3 else 0)

"""Find and mask e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks (number ranges, check digits, lengths) find what is
written by the book. A character-level bidirectional LSTM with a CRF adds what is
written otherwise. It learns from the patterns' spans, from copies of them that are
written in other ways, and from numbers that are no personal data. A text is laid out in
overlapping windows; each character takes its label from the window in which it lies most
centrally, so spans across windows come out whole. The spans are those of reading every
window: a span without a digit, an @ sign or the word "at" never counts, so reading starts
at these and goes on in both directions for as long as a span does.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.llm.bilstm_crf import CHARACTERS, Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end (exclusive), number of the kind

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits whose start gave none.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOT = re.compile(r"\b[Dd][Oo][Tt]\b")
_TRIGGER = re.compile(r"[0-9@]|\b[Dd][Oo][Tt]\b")
_AT = re.compile(r"(?<![A-Za-z0-9_])at(?![A-Za-z0-9_])")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+")

#: Characters of a window, and the distance from one to the next.
WINDOW, STEP = 64, 32
#: Characters at each end of a window that another window sees better.
_EDGE = (WINDOW - STEP) // 2
#: Altered copies of each text with personal data that the tagger learns from.
COPIES = 4
#: Windows that travel in one batch of examples.
_TOGETHER = 4096
_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and then kind.

    Each kind is searched from left to right without overlaps; a match that
    fails its check is dropped, not tried again in part.
    """
    spans = [(start, end, 0) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _characters(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(code < CHARACTERS, code, 0).astype(np.uint8)


def _needed(text: str, code: np.ndarray) -> np.ndarray:
    """Positions of which every span that can count holds at least one (see ``_plausible``)."""
    hit = [np.flatnonzero((code == 64) | ((code >= 48) & (code <= 57)))]
    done = 0
    for m in _AT.finditer(text):
        if m.start() >= done:
            # A span that holds a part of a name takes in the rest of it, "at" included.
            start, end = m.start(), _NAME.match(text, m.start()).end()
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            hit.append(np.arange(start, end))
            done = end
    return np.concatenate(hit)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and characters of the windows of a text that are worth learning from."""
    code = _characters(text)
    hit = np.flatnonzero((code == 64) | ((code >= 48) & (code <= 57)))
    hit = np.append(hit, [m.start() for m in _DOT.finditer(text)]).astype(np.int64)
    # Each of these places lies in all windows that reach it.
    starts = np.unique(np.concatenate([hit // STEP * STEP, hit // STEP * STEP - STEP]))
    padded = np.concatenate([np.zeros(STEP, np.uint8), code, np.zeros(WINDOW, np.uint8)])
    return starts, padded[(starts + STEP)[:, None] + np.arange(WINDOW)]


def _labels(starts: np.ndarray, spans: list[Span], size: int) -> np.ndarray:
    labels = np.zeros(size + STEP + WINDOW, np.int8)
    for start, end, kind in spans:
        labels[start + STEP : end + STEP] = kind + 1
    return labels[(starts + STEP)[:, None] + np.arange(WINDOW)]


def _rewritten(part: str, kind: int, names: list[str], random: Random) -> str:
    """An e-mail or IP address, card or phone number like this one in a less regular form."""
    if kind == 0:
        local, _, domain = part.partition("@")
        if len(names) > 2 and random.random() < 0.7:
            local = random.choice([".", "_", "-", ""]).join(random.sample(names, 2)).lower()
            domain = f"{random.choice(['', 'mail.'])}{random.choice([*names, 'example'])}.{random.choice(['com', 'org', 'net', 'de', 'fr', 'es'])}".lower()
        at, dot = random.choice([(" @ ", "."), ("@ ", "."), (" @", " . "), ("(at)", "."), (" at ", " dot "), ("[at]", "[dot]"), (" (at) ", " (dot) ")])
        return local + at + domain.replace(".", dot)
    if kind == 1:
        return random.choice([" . ", ". ", "[.]", "(.)", ",", " dot "]).join(part.split("."))
    digits = re.sub("[^0-9]", "", part)
    between = random.choice([".", "/", "  ", " - ", "_", ". ", " / "])
    if kind == 2:
        return between.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    opening = random.choice([f"({area}) ", f"({area})", f"{area}{between}", f"00{digits[:-10]} {area} ", f"{digits[:-10]}{between}{area}{between}"])
    return opening + first + random.choice([between, "-", "."]) + last


def _look_alike(random: Random) -> str:
    """A number that is no personal data: a date, time, price, version, size or reference."""
    a, b, c = (random.randint(1, 99) for _ in range(3))
    forms = [f"{2000 + a % 30}-{b % 12 + 1:02d}-{c % 28 + 1:02d}", f"{c % 28 + 1}.{b % 12 + 1}.{1950 + a}", f"{a % 24}:{b % 60:02d}:{c % 60:02d}", f"{a},{b * 10:03d}.{c:02d}"]
    forms += [f"version {a % 9}.{b % 20}.{c}", f"{a * b} x {c}", f"No. {a}{b}-{c * 37}", f"pages {a}-{a + b}", f"{a}.{b} %", f"{1900 + a}/{b}", f"{a * b * c}", f"dot {a}"]
    return random.choice(forms)


def _altered(text: str, spans: list[Span], random: Random) -> tuple[str, list[Span]]:
    """A text with its spans written otherwise and some look-alikes put in."""
    names = re.findall("[A-Za-z]{3,9}", text)
    copy, size, at, moved = [], 0, 0, []
    for start, end, kind in spans:
        if start >= at:
            before = f"{text[at:start]}{_look_alike(random)} and " if random.random() < 0.5 else text[at:start]
            part = _rewritten(text[start:end], kind, names, random)
            moved.append((size + len(before), size + len(before) + len(part), kind))
            copy += [before, part]
            size, at = size + len(before) + len(part), end
    return "".join(copy) + text[at:], moved


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows and labels of each text, and of altered copies of those with spans."""
    held: dict[str, list[bytes]] = {"window": [], "labels": []}
    for batch in batches:
        for text in batch["text"].to_pylist():
            if not text or not _TRIGGER.search(text):
                continue
            spans = pattern_spans(text)
            random = Random(zlib.crc32(text.encode(errors="replace")))
            for written, found in [(text, spans), *(_altered(text, spans, random) for _ in range(COPIES if spans else 0))]:
                starts, windows = _windows(written)
                held["window"] += [w.tobytes() for w in windows]
                held["labels"] += [w.tobytes() for w in _labels(starts, found, len(written))]
                if len(held["window"]) >= _TOGETHER:
                    yield pa.RecordBatch.from_pydict(held, _EXAMPLE)
                    held = {"window": [], "labels": []}
    yield pa.RecordBatch.from_pydict(held, _EXAMPLE)


_EXAMPLE = pa.schema([("window", pa.binary()), ("labels", pa.binary())])


def train(docs: DataFrame, most_windows: int = 4000, seed: int = 0) -> Tagger:
    """Train the tagger on spans that the patterns label in the documents, and on altered copies.

    It learns from ``most_windows`` windows (all, if there are fewer), drawn from
    all documents by a hash of their characters. One job reads the texts once, and
    its last task trains on the sample, so the session's own process is free.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        tagger = fitted([window for window, _ in sample], [labels for _, labels in sample], seed)
        yield pa.RecordBatch.from_pydict({"tagger": [pickle.dumps(tagger)]})

    examples = docs.select("text").mapInArrow(_examples, "window binary, labels binary").distinct()
    sample = examples.orderBy(F.xxhash64("window", F.lit(seed)), "window", "labels").limit(most_windows)
    trained = sample.coalesce(1).mapInArrow(fit, "tagger binary").first()
    # Without any example there may be no task at all.
    return pickle.loads(trained[0]) if trained else fitted([], [], seed)


def fitted(windows: list[bytes], labels: list[bytes], seed: int = 0) -> Tagger:
    """A tagger for these windows. A fifth of them, held out, sets how sure a span must be:
    so sure that no more than one in a hundred of them is wrong."""
    tagger = Tagger(len(KINDS) + 1, hidden=24, seed=seed)
    if not windows:
        return tagger
    x, y = (np.frombuffer(b"".join(part), np.uint8).reshape(-1, WINDOW) for part in (windows, labels))
    held = np.arange(len(x)) % 5 == 0
    tagger.fit(x[~held] if len(x) > 4 else x, y[~held] if len(x) > 4 else y, steps=500, seed=seed)
    paths, sure = tagger.decode(x[held])
    inner = slice(1, WINDOW - 1)
    right, margins = [], []
    for path, margin, truth in zip(paths, sure, y[held]):
        edge = np.flatnonzero(np.diff(path, prepend=0, append=0))
        for a, b in zip(edge[:-1], edge[1:]):
            if path[a] and inner.start <= a and b <= inner.stop:
                right.append((truth[a:b] == path[a]).mean() > 0.5)
                margins.append(margin[a:b].mean())
    order = np.argsort(margins)[::-1]
    wrong = np.cumsum(~np.array(right, bool)[order]) if right else np.zeros(0)
    good = np.flatnonzero(wrong <= 0.01 * np.arange(1, len(order) + 1))
    tagger.margin = float(np.array(margins)[order][good[-1]]) if len(good) else np.inf
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger, margin: float) -> list[list[Span]]:
    """Spans that the tagger finds in texts, windows reconciled over each whole text.

    A span counts if its labels beat "none" by ``margin`` on average. Spans that
    could not be what they claim may be missing.
    """
    # All texts lie in one row of steps, a window starting at each; the last step of a text starts none.
    steps = [(len(t) - 1 + _EDGE) // STEP + 2 for t in texts]
    begins = np.cumsum([0, *steps])
    code, done, wanted = np.zeros(begins[-1] * STEP, np.uint8), np.zeros(begins[-1], bool), np.zeros(begins[-1], bool)
    done[begins[1:] - 1] = True
    for text, begin in zip(texts, begins):
        own = _characters(text)
        code[(begin + 1) * STEP :][: len(text)] = own
        wanted[begin + (_needed(text, own) + _EDGE) // STEP] = True
    label, sure = np.zeros(len(code), np.int8), np.zeros(len(code), np.float32)
    while wanted.any():
        now = np.flatnonzero(wanted)
        for at in (now[i : i + 256] for i in range(0, len(now), 256)):
            place = at[:, None] * STEP + np.arange(WINDOW)
            path, beats = tagger.decode(code[place])
            middle = place[:, _EDGE:-_EDGE]
            label[middle], sure[middle] = path[:, _EDGE:-_EDGE], beats[:, _EDGE:-_EDGE]
        done |= wanted
        # What reaches the end of a window's part goes on in the next window.
        wanted[:] = False
        wanted[now[label[now * STEP + _EDGE] > 0] - 1] = True
        wanted[now[label[now * STEP + _EDGE + STEP - 1] > 0] + 1] = True
        wanted &= ~done
    found = []
    for text, begin in zip(texts, begins):
        own = slice((begin + 1) * STEP, (begin + 1) * STEP + len(text))
        path, beats = label[own], sure[own]
        edge = np.flatnonzero(np.diff(path, prepend=0, append=0))
        found.append([(int(a), int(b), int(path[a]) - 1) for a, b in zip(edge[:-1], edge[1:]) if path[a] and beats[a:b].mean() >= margin])
    return found


def _whole(text: str, start: int, end: int, kind: int) -> tuple[int, int]:
    """A tagged span without blanks at its ends, and with the rest of numbers or names that it cuts."""
    joined = _LOCAL if kind == 0 else frozenset("0123456789")
    while start < end and text[start] in " ,;:":
        start += 1
    while end > start and text[end - 1] in " ,;:.":
        end -= 1
    while start and text[start - 1] in joined and text[start] in joined:
        start -= 1
    while end < len(text) and text[end] in joined and text[end - 1] in joined:
        end += 1
    return start, end - (text[end - 1 : end] == ".")


def _plausible(part: str, kind: int) -> bool:
    """Whether a tagged span can be what it claims, however it is written."""
    numbers = re.findall("[0-9]+", part)
    digits = "".join(numbers)
    if kind == 0:
        return bool(re.search(r".@.|\bat\b", part)) and bool(re.search(r"\.|\b[Dd][Oo][Tt]\b", part))
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def _merged(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """The patterns' spans, and tagged ones apart from them that can be what they claim."""
    taken = np.zeros(len(text) + 1, bool)
    for start, end, _ in base:
        taken[start:end] = True
    added = []
    for start, end, kind in tagged:
        start, end = _whole(text, start, end, kind)
        if not taken[start:end].any() and _plausible(text[start:end], kind):
            added.append((start, end, kind))
    return sorted([*base, *added], key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame, tagger: Tagger, margin: float | None = None) -> DataFrame:
    """Add the spans of personal data in each whole text.

    A span that only the tagger finds counts if it is sure by ``margin``; by
    default by what training found to be safe.

    Adds ``pattern_spans`` (what the patterns find) and ``spans`` (these and
    what the tagger adds, never overlapping them), each an array of kind, start
    and end in code points, end exclusive, by start and then kind. Null and
    empty texts have none. Own columns of these names are replaced.
    """

    margin = tagger.margin if margin is None else margin

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 200) for b in batches for at in range(0, len(b), 200)):
            texts = batch["text"].to_pylist()
            some = [i for i, t in enumerate(texts) if t]
            base: list[list[Span]] = [[] for _ in texts]
            every = list(base)
            for i, tagged in zip(some, tagged_spans([texts[i] for i in some], tagger, margin)):
                base[i] = pattern_spans(texts[i])
                every[i] = _merged(texts[i], base[i], tagged)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            spans = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in row] for row in x], kind) for x in (base, every)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *spans], names=[*batch.schema.names, "pattern_spans", "spans"])

    docs = docs.drop("pattern_spans", "spans")
    return docs.mapInArrow(task, T.StructType([*docs.schema.fields, T.StructField("pattern_spans", _SPANS), T.StructField("spans", _SPANS)]))


def masked_text() -> Column:
    """The text of a row with every one of its ``spans`` replaced by its kind in brackets."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def mask(done: Column, span: Column) -> Column:
        before = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["end"] > done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(done["text"], before, mark).alias("text"), F.greatest(span["end"], done["at"]).alias("at"))

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text")))

    return F.when(F.size("spans") > 0, F.aggregate("spans", start, mask, rest)).otherwise(F.col("text"))

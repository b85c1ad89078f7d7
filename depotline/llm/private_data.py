"""Personal data in documents: e-mail addresses, IP addresses, card numbers and phone numbers.

Two finders work together. Fixed patterns with their checks find the regular
spellings and always hold. A character tagger (bidirectional LSTM with CRF
transitions) adds spellings that the patterns miss, such as phone numbers
without a country code. It is trained on the patterns' own finds in a bounded
sample of windows, half of them respelled in those ways, among windows of other
text with digits.

The tagger reads the whole text in overlapping windows. A window without a digit
or an ``@`` can hold none of the four kinds and is passed over. A find that
touches the cut edge of a window is left to the neighbour that shows it whole.
All finds of a document are then reconciled together: those that do not overlap
and have the highest total probability stay.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from depotline.llm import tagger
from depotline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Characters in a window, and from one window to the next; the overlap shows any find of up to half a window whole.
WINDOW = 96
STRIDE = 48
#: Labelled windows that the tagger is trained on at most.
TRAINING_WINDOWS = 1500
#: An added span needs this probability at each of its characters.
SURE = 0.9

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
#: Labels: 0 outside, then first and later characters of each kind.
_LABELS = 1 + 2 * len(KINDS)
#: Character classes: 1-95 printable ASCII, then line break, other letters, the rest; 0 pads.
_CHARS = 99

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _is_octet(digits: str) -> bool:
    """Whether the number is at most 255. It may have any number of leading zeros, more than ``int`` reads."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _emails(text: str) -> list[tuple[int, int]]:
    """From each @ back over the local part and on over the host, so that long runs without an @ cost nothing."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            found.append((start, done))
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))
    return found


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every regular spelling, by kind and start; spans of different kinds may overlap."""
    if not _HINT.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_octet(x) for x in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def char_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points == 10, 96, np.where(points >= 0xC0, 97, 98))).astype(np.int64)


def windows_with_hints(text: str) -> list[int]:
    """Starts of the windows that hold a digit or @; together the windows cover the whole text."""
    starts = set()
    for m in re.finditer(r"[0-9@]+", text):
        first = max(0, -(-(m.start() - WINDOW + 1) // STRIDE))
        starts.update(range(first * STRIDE, m.end(), STRIDE))
    return sorted(starts)


def _padded(classes: np.ndarray, start: int) -> np.ndarray:
    part = classes[start : start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)))


def reconcile(found: list[tuple[int, int, int, float]]) -> list[Span]:
    """Of (kind, start, end, probability), the spans without overlap whose probabilities have the highest sum."""
    best: dict[Span, float] = {}
    for kind, a, b, sure in found:
        best[kind, a, b] = max(best.get((kind, a, b), 0.0), sure)
    spans = sorted(best, key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in spans]
    totals, take = [0.0], []
    for span in spans:
        before = int(np.searchsorted(ends, span[1], side="right"))
        before = min(before, len(take))
        with_it = totals[before] + best[span]
        take.append((with_it > totals[-1], before))
        totals.append(max(with_it, totals[-1]))
    kept, k = [], len(spans)
    while k:
        used, before = take[k - 1]
        if used:
            kept.append(spans[k - 1])
        k = before if used else k - 1
    return kept[::-1]


def tagged_spans(model: dict, texts: list[str], batch: int = 512) -> list[list[Span]]:
    """The tagger's finds in each text, reconciled over its windows."""
    at = [(row, start) for row, text in enumerate(texts) for start in windows_with_hints(text)]
    found: list[list] = [[] for _ in texts]
    row_classes = (-1, np.zeros(0, np.int64))
    for k in range(0, len(at), batch):
        part, chars = at[k : k + batch], []
        for row, start in part:
            if row_classes[0] != row:
                row_classes = (row, char_classes(texts[row]))
            chars.append(_padded(row_classes[1], start))
        scores = tagger.label_scores(model, np.stack(chars, axis=1))
        labels, likely = tagger.best_labels(model, scores), tagger.marginals(model, scores)[0]
        for w, (row, start) in enumerate(part):
            own, length = labels[:, w], len(texts[row])
            t = 0
            while t < WINDOW:
                if own[t] == 0:
                    t += 1
                    continue
                kind, end = (own[t] - 1) // 2, t + 1
                while end < WINDOW and own[end] == 2 * kind + 2:
                    end += 1
                whole = (t > 0 or start == 0) and (end < WINDOW or start + end >= length) and start + end <= length
                sure = float(likely[np.arange(t, end), w, own[t:end]].min())
                if whole and sure >= SURE and _plausible(kind, texts[row][start + t : start + end]):
                    found[row].append((int(kind), start + t, start + end, sure))
                t = end
    return [reconcile(f) for f in found]


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span has what any spelling of its kind must have."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == 0:
        return "@" in text and "." in text.partition("@")[2]
    if kind == 1:
        return len(parts := re.findall(r"[0-9]+", text)) == 4 and all(len(x) < 4 and int(x) < 256 for x in parts)
    if kind == 2:
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15 and not re.search(r"[A-Za-z]", text)


def respelled(kind: int, text: str) -> str:
    """A spelling of a find that the patterns do not know."""
    if kind == 0:
        return text.replace("@", " @ ")
    if kind == 1:
        return text.replace(".", " . ")
    if kind == 2:
        digits = re.sub(r"[^0-9]", "", text)
        return ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return re.sub(r"^\+[0-9]{1,3}[\x20-]?", "", text)


def training_windows(text: str) -> list[tuple[str, list[int]]]:
    """Windows of a text around its digits, with a label for each character; each find also respelled."""
    spans, made = pattern_spans(text), []
    for kind, a, b in spans:
        start = max(0, a - (a * 7 + b) % STRIDE)
        inside = [s for s in spans if s[1] < start + WINDOW and s[2] > start]
        if len(inside) > 1 or b > start + WINDOW:
            continue
        for own in (text[a:b], respelled(kind, text[a:b])):
            window = text[start:a] + own + text[b : start + WINDOW]
            labels = [0] * (a - start) + [2 * kind + 1] + [2 * kind + 2] * (len(own) - 1) + [0] * WINDOW
            if a - start + len(own) <= WINDOW:
                made.append((window[:WINDOW], labels[: len(window[:WINDOW])]))
    for start in windows_with_hints(text):
        if not any(a < start + WINDOW and b > start for _, a, b in spans):
            window = text[start : start + WINDOW]
            made.append((window, [0] * len(window)))
    return made


_WINDOW_TYPE = ArrayType(StructType([StructField("window", StringType()), StructField("labels", ArrayType(IntegerType())), StructField("found", BooleanType())]))


@F.arrow_udf(_WINDOW_TYPE)
def _labelled(texts: pa.Array) -> pa.Array:
    rows = [[{"window": w, "labels": y, "found": any(y)} for w, y in training_windows(t.as_py() or "")] for t in texts]
    kind = pa.list_(pa.struct([("window", pa.string()), ("labels", pa.list_(pa.int32())), ("found", pa.bool_())]))
    return pa.array(rows, kind)


def train_tagger(docs: DataFrame, most: int = TRAINING_WINDOWS) -> dict | None:
    """A tagger fitted to at most ``most`` windows, two thirds of them with a find; None if the patterns find nothing.

    The windows are those with the smallest hash, so the same documents give the same tagger.
    """
    windows = docs.where(F.col("text").rlike("[0-9@]")).select(F.inline(_labelled("text")))
    order = F.xxhash64("window")
    rows = (
        windows.withColumn("rank", F.row_number().over(Window.partitionBy("found", F.pmod(order, F.lit(64))).orderBy(order, "window")))
        .where(F.col("rank") <= F.lit(most // 32 + 1))
        .select("window", "labels", "found").distinct().collect()
    )
    found = sorted(tuple(r) for r in rows if r["found"])[: 2 * most // 3]
    if not found:
        return None
    rows = found + sorted(tuple(r) for r in rows if not r["found"])[: most - len(found)]
    chars = np.stack([_padded(char_classes(w), 0) for w, _, _ in rows], axis=1)
    gold = np.stack([np.pad(np.array(y, np.int64), (0, WINDOW - len(y))) for _, y, _ in rows], axis=1)
    return tagger.train(chars, gold, _CHARS, _LABELS)


def all_spans(model: dict | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with what the tagger adds where no pattern found anything."""
    base = [pattern_spans(t) for t in texts]
    tagged = tagged_spans(model, texts) if model else [[] for _ in texts]
    return [
        (b, sorted(b + [s for s in more if not any(s[1] < y and x < s[2] for _, x, y in b)]))
        for b, more in zip(base, tagged)
    ]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, counts and digest of the patterns' spans, and all spans as ``kind:start:end``.

    Positions are code points, the end is exclusive. A null text has no spans.
    """
    model = train_tagger(docs)
    fields = {**{f"n_{k}": pa.int64() for k in KINDS}, "base_sha256": pa.string(), "spans": pa.string()}

    @F.arrow_udf("struct<n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string>")
    def spans_of(texts: pa.Array) -> pa.Array:
        rows = []
        for k in range(0, len(texts), 256):
            for base, spans in all_spans(model, [t.as_py() or "" for t in texts[k : k + 256]]):
                kinds = [s[0] for s in base]
                counts = {f"n_{name}": kinds.count(i) for i, name in enumerate(KINDS)}
                rows.append(counts | {"base_sha256": hashlib.sha256(written(base).encode()).hexdigest(), "spans": written(spans)})
        return pa.array(rows, pa.struct(list(fields.items())))

    return docs.select("doc_id", spans_of("text").alias("found")).select("doc_id", "found.*")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            parts += [text[done:a], f"<{KINDS[kind]}>"]
        done = max(done, b)
    return "".join(parts) + text[done:]


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; null stays null, and ``n_chars`` follows if it is there."""
    model = train_tagger(docs)

    @F.arrow_udf(StringType())
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(texts), 256):
            part = texts[k : k + 256].to_pylist()
            found = all_spans(model, [t or "" for t in part])
            out += [t if t is None else mask(t, spans) for t, (_, spans) in zip(part, found)]
        return pa.array(out, pa.string())

    changed = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def private_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return find_private_data(read_table(spark, source_dir, "documents"))

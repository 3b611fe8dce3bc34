"""Personal data: known forms first, then whatever stands in the words that usually surround them."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
#: A word with a digit or an @ could be an identifier.
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
#: What a group of digits in a longer number is made of, and how many digits such a number has at most.
GROUP, MOST_DIGITS = frozenset("0123456789()+/.-"), 19


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Emails, IP addresses, card and phone numbers as (place in ``KINDS``, start, end), in that order."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for kind, form, low, high in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in form.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _joined(text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The words, with digit groups that one space parts taken as one number; a row of more digits than any number has stays apart."""
    run: list[tuple[int, int]] = []
    digits, is_open = 0, False
    for start, end in [*words, (-1, -1)]:
        word = text[start:end] if start >= 0 else ""
        group = word.rstrip(".,;:!?")
        is_group = bool(group) and GROUP.issuperset(group)
        if not (is_open and is_group and start == run[-1][1] + 1 and text[start - 1] == " "):
            yield from [(run[0][0], run[-1][1])] if run and digits <= MOST_DIGITS else run
            run, digits = [], 0
        if start >= 0:
            run.append((start, end))
            digits += sum(c.isdigit() for c in group)
            is_open = is_group and group == word


class _Surroundings:
    """The words around identifiers in one text."""

    def __init__(self, text: str):
        self.text = text
        self.words = [m.span() for m in WORD.finditer(text)]
        self.starts = [start for start, _ in self.words]
        self.named: dict[int, str] = {}

    def word(self, i: int) -> str:
        if i not in self.named:
            start, end = self.words[i]
            self.named[i] = _named(self.text[start:end])
        return self.named[i]

    def patterns(self, start: int, end: int, since: int) -> list[str]:
        """The patterns in which an identifier (_) stands: after two words, after one, and before one, in lower case.

        What its own word has before it counts as a word, from ``since``, the
        end of the identifier before. What its own word has after it, such as a
        full stop, is not the next word.
        """
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        own = self.text[max(self.starts[first], since) : start]
        before = [self.word(i) for i in range(max(first - 2, 0), first)] + ([_named(own)] if own else [])
        before = before[-2:]
        following = [self.word(last + 1)] if last + 1 < len(self.words) else []
        return [" ".join([*before[k:], "_"]) for k in range(len(before))] + [f"_ {word}" for word in following]


def _named(word: str) -> str:
    """The word in lower case; a digest stands for a very long one, so that patterns stay short."""
    return word.lower() if len(word) <= 80 else hashlib.md5(word.lower().encode()).hexdigest()


FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("patterns", pa.list_(pa.string())), ("instance", pa.string())]))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, found = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            base = known_forms(text)
            digests.append(hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base).encode()).hexdigest())
            taken = sorted((a, b) for _, a, b in base)
            free, i = [], 0
            for m in CANDIDATE.finditer(text):
                while i < len(taken) and taken[i][1] <= m.start():
                    i += 1
                if i == len(taken) or taken[i][0] >= m.end():
                    free.append(m.span())
            rows = [*base, *((None, *span) for span in _joined(text, free))]
            around, ends = _Surroundings(text) if rows else None, sorted(b for _, _, b in rows)
            found.append([(k, a, b, around.patterns(a, b, ends[i - 1] if (i := bisect_right(ends, a)) else 0), hashlib.md5(text[a:b].encode()).hexdigest()) for k, a, b in rows])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.string()), pa.array([[dict(zip(("kind", "start", "end", "patterns", "instance"), r, strict=True)) for r in rows] for rows in found], FOUND)],
            ["doc_id", "base_sha256", "found"],
        )


def learned_instances(places: DataFrame, rounds: int = 3, least_seeds: int = 3, least_confidence: float = 0.75, least_share: float = 0.5) -> DataFrame:
    """Instances that mostly stand in patterns of known personal data, with those patterns.

    ``places`` has patterns, instance and kind, null where unknown. A pattern's
    confidence in a kind is the summed belief in its instances of that kind over
    their number plus one; patterns with less than ``least_seeds`` in summed
    belief or below ``least_confidence`` teach nothing. The belief in an unknown
    instance is the mean confidence over all the different surroundings it
    stands in, where each counts by its best pattern and one that teaches
    nothing as 0. An instance is learned if ``least_share`` of its surroundings
    teach the same kind, so a common number is not taken for an identifier
    because it once stood in the place of one. Beliefs and confidences are worked
    out in turn.

    Returns pattern, instance and kind: where the instances learned are personal data.
    """
    known = stored(places.filter("kind is not null").groupBy("instance").agg(F.min("kind").alias("kind"), F.lit(1.0).alias("belief")), "known-instances")
    around = stored(places.select("instance", "patterns").distinct().withColumn("around", F.xxhash64("patterns")), "surroundings")
    links = around.select("instance", "around", F.explode("patterns").alias("pattern"))
    pairs = stored(links.select("pattern", "instance").distinct(), "pattern-links")
    unknown = stored(around.groupBy("instance").agg(F.count("*").alias("n")).join(known, "instance", "left_anti"), "unknown-instances")
    beliefs, patterns, learned = known, None, None
    for _ in range(rounds):
        summed = [F.sum(F.when(F.col("kind") == k, F.col("belief")).otherwise(0.0)).alias("belief") for k in range(len(KINDS))]
        best = F.array_max(F.array(*[F.struct(b.alias("belief"), F.lit(-k).alias("kind")) for k, b in enumerate(summed)]))
        patterns = stored(pairs.join(beliefs, "instance", "left").groupBy("pattern").agg(best.alias("best"), F.count("*").alias("n")).select(
            "pattern", (F.col("best.belief") / (F.col("n") + 1)).alias("confidence"), (-F.col("best.kind")).alias("kind"), F.col("best.belief").alias("seen")
        ).filter((F.col("seen") >= least_seeds) & (F.col("confidence") >= least_confidence)), "sure-patterns")
        taught = links.join(patterns, "pattern").groupBy("instance", "around").agg(F.max(F.struct("confidence", "kind")).alias("best"))
        learned = stored(taught.groupBy("instance", F.col("best.kind").alias("kind")).agg(F.sum("best.confidence").alias("total"), F.count("*").alias("sure")).join(
            unknown, "instance"
        ).filter(F.col("sure") >= least_share * F.col("n")).groupBy("instance").agg(
            F.max(F.struct((F.col("total") / F.col("n")).alias("belief"), "kind")).alias("best")
        ).select("instance", "best.kind", "best.belief"), "learned-instances")
        beliefs = known.unionByName(learned)
    return pairs.join(patterns.select("pattern", "kind"), "pattern").join(learned.select("instance", "kind"), ["instance", "kind"])


def personal_data(docs: DataFrame, **options) -> DataFrame:
    """Where personal data stands in each document.

    Emails, IP addresses, card numbers and phone numbers in their usual forms
    are found in the whole text. They are the seeds from which
    ``learned_instances`` learns in which words such data stands; other words
    with a digit or an @ in them, and numbers in several groups of digits, that it recognises are added where they stand in
    such words, unless they touch data already found.

    A null text counts as empty. An empty table gives an empty result. Repeated
    rows are each returned. Other columns are ignored.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the data in usual forms;
    base_sha256 of those as kind:start:end, in the order of kinds and then
    starts, joined by commas; and spans, all data found, written the same way.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _extracted, "doc_id long, base_sha256 string, found array<struct<kind: int, start: long, end: long, patterns: array<string>, instance: string>>"
    ), "personal-data")
    single = found.select("doc_id", F.explode("found").alias("at")).select("doc_id", "at.*")
    learned = learned_instances(single.select("patterns", "instance", "kind"), **options)
    unknown = single.filter("kind is null").select("doc_id", "start", "end", "instance", F.explode("patterns").alias("pattern"))
    added = unknown.join(learned, ["pattern", "instance"]).groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))

    base = F.transform(F.filter("found", lambda s: s["kind"].isNotNull()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    every = F.array_sort(F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added")))
    kinds = F.array(*map(F.lit, KINDS))
    written = F.array_join(F.transform(every, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    counts = [F.size(F.filter("found", _of_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.join(added, "doc_id", "left").select("doc_id", *counts, "base_sha256", written.alias("spans"))


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind

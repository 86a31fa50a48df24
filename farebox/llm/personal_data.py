"""Personal data in texts: exact patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers have patterns
that suffice.  People's names and account numbers have not.  For these, candidate spans
are gathered and several labelers vote on each: its shape, a gazetteer of given names or
the checksum of an IBAN, the words before it, and its place in the sentence.  No labeler is right all the time and
nothing is labelled by hand.  Expectation-maximisation finds from their agreement how
reliable each one is.  The estimated labels then train a logistic classifier on the features
of the spans, which decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "person", "account")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Common given names in several languages.
GIVEN_NAMES = frozenset(
    "Adam Alexander Alice Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christian "
    "Christine Claire Claudia Daniel David Elena Elizabeth Emma Eric Eva Fatima Francisco Frank George Hans Helen "
    "Isabel Jack James Jan Jane Javier Jean Jennifer Johann John Jorge Joseph Juan Julia Karl Katharina Laura Linda "
    "Louis Lucia Luis Manuel Maria Marie Mark Martin Mary Michael Miguel Mohammed Monika Nicolas Olga Patricia Paul "
    "Pedro Peter Petra Philippe Pierre Rachel Richard Robert Rosa Sabine Sarah Sofia Sophie Stefan Susan Teresa Thomas "
    "Ursula Victor Walter William Wolfgang".split()
)
_PERSON = re.compile(r"\b[A-Z][a-zà-öø-ÿß]+(?: (?:[A-Z]\.|(?:van|von|de|da|del|der) )?[A-Z][a-zà-öø-ÿß]+){1,2}\b")
_IBAN = r"[A-Z]{2}[0-9]{2}(?:(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?|(?: ?[A-Z0-9]{4}){2} ?[A-Z0-9]{3})"
_ACCOUNT = re.compile(rf"(?<![\w.+-])(?:{_IBAN}|[0-9]{{2,6}}(?:[ -][0-9]{{2,6}}){{1,4}}|[0-9]{{7,11}})(?![\w-])")
_ACCOUNT_SHAPE = re.compile(r"[A-Z]{2}[0-9]{2}.*|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}")
_PERSON_CUE = re.compile(
    r"(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|sr|sra|m|mme)\.?|\b(?:name is|named|contact|by|from|dear|signed|name:|je m'appelle|me llamo|ich heiße)) ?$", re.I
)
_ACCOUNT_CUE = re.compile(r"\b(?:ssn|account|acct|iban|tax id|passport|phone|tel|call|konto|cuenta|compte)\b[^\n.]{0,12}$", re.I)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban(text: str) -> bool:
    """Whether the check digits of an IBAN hold."""
    text = text.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in text[4:] + text[:4])) % 97 == 1


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of the base kinds, in this order; spans of one kind never overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(done, at + 1))
    for match in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(x.isdigit() for x in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


#: A candidate: its votes (1 for, 0 against, -1 none) by the labelers, and its further features.
Signs = tuple[int, ...]
LABELERS = 4


def candidates(text: str, exact: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, Signs]]:
    """(start, place in KINDS, end, signs) of names and numbers outside the exact spans."""
    for kind, pattern in ((4, _PERSON), (5, _ACCOUNT)):
        taken = 0
        for match in pattern.finditer(text):
            start, end = match.span()
            while taken < len(exact) and exact[taken][2] <= start:
                taken += 1
            if taken < len(exact) and exact[taken][0] < end:
                continue
            found = match[0]
            if kind == 5 and found[0].isalpha() and not _iban(found) and _iban(shorter := found.rpartition(" ")[0] or found):
                found, end = shorter, start + len(shorter)  # a short word in capitals follows
            before = text[max(0, start - 30) : start]
            opens = not before.strip() or before.rstrip(" ")[-1:] in ".!?\n:"
            words = found.split(" ")
            if kind == 4:
                votes = (
                    1 if all(2 < len(x) < 12 for x in words) else 0,
                    1 if words[0] in GIVEN_NAMES else -1,
                    1 if _PERSON_CUE.search(before) else -1,
                    0 if opens else -1,
                )
            else:
                strong = bool(_ACCOUNT_SHAPE.fullmatch(found))
                votes = (
                    int(strong),
                    int(_iban(found)) if found[0].isalpha() else -1,
                    # That no cue stands before it says nothing against a number in the shape of an account.
                    1 if _ACCOUNT_CUE.search(before) else -int(strong),
                    -1,
                )
            yield start, kind, end, (kind, *votes, min(len(words), 4), min((end - start) // 6, 4), int(opens))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each row of ``votes`` the probability that its spans are personal data, by expectation-maximisation.

    ``counts`` says how many spans voted so.  It starts from the majority, leaning to "no".
    """
    likely = (0.2 + (votes == 1).sum(axis=1)) / (1 + (votes >= 0).sum(axis=1))
    for _ in range(rounds):
        weights = np.stack([(1 - likely) * counts, likely * counts])
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        scores = np.repeat(np.log(prior)[:, None], len(votes), axis=1)
        for column in votes.T:
            for vote in (0, 1):
                rate = (weights[:, column == vote].sum(axis=1) + (1, 1)) / (weights[:, column >= 0].sum(axis=1) + 2)
                scores[:, column == vote] += np.log(rate)[:, None]
        likely = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -50, 50)))
    return likely


def train(signs: dict[Signs, int]) -> dict[Signs, bool]:
    """Whether spans with given signs are personal data.  The signs take few values, so all of them are tabled."""
    verdicts: dict[Signs, bool] = {}
    for kind in (4, 5):
        own = [x for x in signs if x[0] == kind]
        if not own:
            continue
        table, counts = np.array(own), np.array([signs[x] for x in own], float)
        votes = table[:, 1 : 1 + LABELERS]
        likely = reliabilities(votes, counts)
        features = np.concatenate([votes == 1, votes == 0, np.eye(5)[table[:, -3]], np.eye(5)[table[:, -2]], table[:, -1:], np.ones((len(own), 1))], axis=1)
        weights, share = np.zeros(features.shape[1]), counts / counts.sum()
        for _ in range(2_000):
            guess = 1 / (1 + np.exp(-features @ weights))
            weights -= 2.0 * (features.T @ (share * (guess - likely)) + 1e-5 * weights)
        # A span needs one vote in its favour that is more than its shape.
        sure = (1 / (1 + np.exp(-features @ weights)) >= 0.5) & (votes[:, 1:] == 1).any(axis=1)
        if kind == 5:
            # The shape of an account suffices if nothing speaks against it: such numbers can be too rare to learn from.
            sure |= (votes[:, 0] == 1) & (votes != 0).all(axis=1)
        verdicts.update(zip(own, sure.tolist()))
    return verdicts


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def learn(documents: DataFrame) -> dict[Signs, bool]:
    """Gathers the votes on all candidates of ``documents`` and trains on them; the driver gets counts by signs."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in (x.as_py() for x in batch.column(0)):
                counts.update(x[3] for x in candidates(text, exact_spans(text)))
        yield pa.RecordBatch.from_arrays([pa.array(map(list, counts), pa.list_(pa.int64())), pa.array(counts.values(), pa.int64())], ["signs", "n"])

    found = _texts(documents).select("text").mapInArrow(per_task, "signs array<long>, n long").groupBy("signs").agg(F.sum("n"))
    return train({tuple(signs): n for signs, n in found.collect()})


def find(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``documents`` (doc_id, text): an array of (kind, start, end) in characters.

    Spans are sorted by start, then in the order of KINDS.  NULL and empty texts have none; repeated rows
    get the same spans.
    """
    verdicts = learn(documents)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (x.as_py() for x in batch.column(1)):
                exact = exact_spans(text)
                more = [x[:3] for x in candidates(text, exact) if verdicts.get(x[3])]
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(exact + more)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return _texts(documents).mapInArrow(per_task, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")

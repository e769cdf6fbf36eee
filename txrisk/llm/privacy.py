"""Replace personal data by keyed surrogates that look alike and keep references apart.

The same person, address or number gets the same surrogate everywhere, whatever its
spelling, and two different ones never share a surrogate.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from txrisk.llm.common import joined, settled
from txrisk.tables import read_table, ship_package

#: Titles that announce a name, with the gender they state; "" is none.
TITLES = {
    "Mr": "m", "Mister": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Sir": "m", "Madam": "f", "Dame": "f", "Lady": "f", "Lord": "m",
    "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Mme": "f", "Mlle": "f", "Signor": "m", "Signora": "f",
    "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "Don": "m", "Doña": "f", "Господин": "m", "Госпожа": "f",
    "Mx": "", "Dr": "", "Doctor": "", "Prof": "", "Professor": "", "Rev": "", "Reverend": "", "Доктор": "", "Профессор": "",
}
#: Surrogate given names by script and gender, and family names by script.
GIVEN = {
    ("latin", "m"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leon", "Martin", "Oscar", "Victor"],
    ("latin", "f"): ["Alma", "Berta", "Clara", "Diana", "Emma", "Flora", "Helena", "Irma", "Laura", "Maria", "Olivia", "Vera"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Максим", "Павел"],
    ("cyrillic", "f"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Лидия", "Мария", "Ольга"],
}
FAMILY_PARTS = {
    "latin": (["Al", "Ber", "Cor", "Dal", "Fer", "Gar", "Hol", "Kel", "Lan", "Mor", "Nor", "Ros", "Tor", "Wes"],
              ["ba", "de", "ga", "li", "ma", "ne", "ri", "so", "ta", "vi"], ["ler", "man", "mont", "nard", "ner", "ton", "val", "wick"]),
    "cyrillic": (["Бел", "Вол", "Гор", "Дол", "Кар", "Лаз", "Мор", "Нов", "Пет", "Сол"],
                 ["а", "е", "и", "о"], ["венко", "менко", "ненко", "ренко", "тенко"]),
}
_NAME = r"[^\W\d_]+(?:['’-][^\W\d_]{2,})*"
_TITLE = rf"(?:{'|'.join(TITLES)})\.?[ ]"
#: Titles and the words after them; a full stop may only follow an initial.
PERSON = re.compile(rf"(?<!\w)((?:{_TITLE})+)({_NAME}(?:(?:(?<=[ ]\w)\.)?[ ]{_NAME}){{0,5}})")
#: Small words inside a name.
PARTICLES = {"da", "de", "del", "della", "den", "der", "di", "du", "la", "le", "van", "von", "y", "zu"}
#: Digits of a phone number that tell it apart; those before them are the country code.
PHONE_DIGITS = 10
#: Tries for a surrogate of fixed length that no original has, before originals are exchanged.
TRIES = 12
PATTERNS = [
    ("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9-]*[A-Za-z0-9])+"),
    ("ip", r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    ("number", r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\4\d{4}\4\d{4}|\d{3}-\d{2}-\d{4})(?!\w)"),
    ("phone", r"(?<![\w.])(?:(?:\+\d{1,3}[ .-]?|1)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\+(?=(?:[ .-]?\d){7})\d{1,3}(?:[ .-]?\d{1,4}){2,6})(?!\w)"),
]
FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS))
#: What every text with an entity holds; others are not searched.
HINT = rf"@|[0-9]{{2}}|[0-9]\.[0-9]|({'|'.join(TITLES)})"


def _person_names(text: str) -> tuple[dict[str, tuple[str, str]], list[tuple[int, int, str, str, str]], set[int]]:
    """Names after a title, as lower-case name to (kind, gender), places of initials, and where titles start."""
    names, single, initials, titles, at = {}, {}, [], set(), 0
    while match := PERSON.search(text, at):
        at = match.end(1)
        titles.update(match.start(1) + t.start() for t in re.finditer(r"\w+", match.group(1)))
        gender = max(TITLES[t] for t in re.findall(r"\w+", match.group(1)))
        words = []
        for word in re.finditer(_NAME, match.group(2)):
            if word.group()[0].isupper() and word.group() not in TITLES:
                words.append(word)
                at = match.start(2) + word.end()
            elif word.group() not in PARTICLES:
                break
        for word in words[:-1]:
            if len(word.group()) > 1:
                names.setdefault(word.group().lower(), ("given", gender))
            else:
                start = match.start(2) + word.start()
                initials.append((start, start + 1, "given", word.group().lower(), gender))
        if words:
            (names if len(words) > 1 else single).setdefault(words[-1].group().lower(), ("family", ""))
    return single | names, initials, titles


def entities(text: str) -> list[tuple[int, int, str, str, str]]:
    """Entities of a text as (start, end, kind, identity, gender), leftmost first.

    The identity is the same for all spellings: digits of a number, without the country
    code of a phone, and lower case of an address or name.  Given and family names are
    entities of their own.  A name that follows a title somewhere in the text is found
    everywhere in it.  Only given names have a gender, when their title states one.
    """
    found = []
    for match in FOUND.finditer(text):
        kind, identity = match.lastgroup, match.group().lower()
        if kind in ("number", "phone"):
            identity = re.sub(r"\D", "", identity)
        found.append((*match.span(), kind, identity[-PHONE_DIGITS:] if kind == "phone" else identity, ""))
    names, people, titles = _person_names(text)
    if names:
        known = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        for match in re.finditer(rf"(?<!\w)(?:{known})(?!\w)", text, re.IGNORECASE):
            name = match.group().lower()
            if match.group()[0].isupper() and name in names and match.start() not in titles:
                people.append((*match.span(), names[name][0], name, names[name][1]))
    taken = np.zeros(len(text) + 1 if people else 0, bool)
    for start, end, *_ in found if people else []:
        taken[start:end] = True
    return sorted(found + [x for x in people if not taken[x[0] : x[1]].any()])


def _luhn(digits: str) -> int:
    """Luhn remainder of a number; 0 for valid card numbers."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, identity: str, attempt: int, key: bytes) -> str:
    """Replacement identity of the same kind; another ``attempt`` gives another one.

    The identity of a given name starts with its gender and a colon, its surrogate doesn't.
    Names and e-mail addresses grow with the attempt, so there are always free ones.
    """
    seed = int.from_bytes(hmac.digest(key, f"{kind}:{attempt}:{identity}".encode("utf-8", "surrogatepass"), hashlib.sha512), "big")

    def pick(options):
        nonlocal seed
        seed, i = divmod(seed, len(options))
        return options[i]

    if kind == "ip":
        # private addresses first, and any once those become scarce
        return ".".join([str(pick(range(1, 224))) if attempt > 2 else "10", *(str(pick(range(256))) for _ in range(3))])
    if kind == "email":
        name, domain = identity.rsplit("@", 1)
        keep = domain.rsplit(".", 1)[1]
        letters = "abcdefghijklmnopqrstuvwxyz"
        fresh = "".join(pick(letters) if c.isalpha() else pick("0123456789") if c.isdigit() else c for c in name[:40])
        fresh += "".join(pick(letters) for _ in range(2 + attempt))
        return f"{fresh}@mail{pick(range(1000))}.example.{keep}"
    if kind in ("given", "family"):
        gender, name = identity.split(":", 1) if kind == "given" else ("", identity)
        script = "cyrillic" if re.search("[Ѐ-ӿ]", name) else "latin"
        if kind == "given":
            options = [x for g in gender or "fm" for x in GIVEN[script, g]]
            return "-".join(pick(options) for _ in range(1 + 2 * attempt)).lower()
        middle = "".join(f"-{pick(FAMILY_PARTS[script][0])}{pick(FAMILY_PARTS[script][2])}" for _ in range(attempt))
        return ("".join(pick(part) for part in FAMILY_PARTS[script]) + middle).lower()
    if kind == "phone":
        # the area code stays unless its numbers become scarce
        kept = identity[: max(0, len(identity) - 7)] if attempt < 3 else ""
    else:
        kept = pick("123456789")
    fresh = kept + "".join(pick("0123456789") for _ in range(len(identity) - len(kept)))
    if kind == "number" and len(identity) > 9 and _luhn(identity) == 0:
        fresh = next(fresh[:-1] + d for d in "0123456789" if _luhn(fresh[:-1] + d) == 0)
    return fresh


def in_form(original: str, kind: str, identity: str) -> str:
    """A surrogate identity written in the format of the original text."""
    if kind in ("given", "family"):
        name = identity.title()
        return name[0] if len(original) == 1 else name.upper() if original.isupper() else name
    if kind in ("number", "phone"):
        digits = re.sub(r"\D", "", original)
        digits = iter(digits[: len(digits) - len(identity)] + identity)
        return re.sub(r"\d", lambda _: next(digits), original)
    return identity.upper() if original.isupper() else identity


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [(i, *entity) for i, t in zip(rows["doc_id"], rows["text"]) for entity in {e[2:] for e in entities(t)}]
        yield pd.DataFrame(found, columns=["doc_id", "kind", "identity", "gender"])


def _exchanged(open_: DataFrame, done: DataFrame) -> DataFrame:
    """Surrogates for numbers and IP addresses whose format has hardly a free value left.

    They take each other's originals in a circle, together with one identity of the format
    that has a surrogate already.  So all surrogates still differ, and none is its own original.
    """
    luhn = F.udf(lambda kind, x: kind == "number" and len(x) > 9 and _luhn(x) == 0, "boolean")
    length = F.when(F.col("kind") != "ip", F.length("identity"))
    form = F.struct("kind", length.alias("length"), luhn("kind", "identity").alias("luhn"))
    open_ = settled(open_.select("kind", "identity", F.lit(None).cast("string").alias("surrogate"), form.alias("form")))
    partner = (
        done.withColumn("form", form).join(open_.select("form").distinct(), "form", "left_semi")
        .groupBy("form").agg(F.min(F.struct("identity", "surrogate")).alias("_one"))
        .select("form.kind", "_one.identity", "_one.surrogate", "form")
    )
    circle = Window.partitionBy("form").orderBy(F.col("surrogate").isNull(), "identity")
    first = F.first("surrogate").over(circle)
    return open_.unionByName(partner).select("kind", "identity", F.coalesce(F.lead("identity").over(circle), first).alias("surrogate"))


def assign_surrogates(names: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for every distinct (kind, identity), unlike all others and all originals.

    Clashes are settled in passes: the smallest identity keeps the surrogate, the others
    and all that hit a real identity try again.  Where a number format is so full of
    originals that ``TRIES`` passes find no free value, the last ones exchange originals.
    """
    done, open_, attempt = None, names, 0
    plain = F.when(F.col("kind") == "given", F.substring_index("identity", ":", -1)).otherwise(F.col("identity"))
    originals = names.select("kind", plain.alias("surrogate"))
    while True:
        def tried(batches: Iterator[pd.DataFrame], attempt: int = attempt) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield rows.assign(surrogate=[surrogate(k, i, attempt, key) for k, i in zip(rows["kind"], rows["identity"])])

        fresh = settled(open_.select("kind", "identity").mapInPandas(tried, "kind string, identity string, surrogate string"))
        free = fresh.join(originals, ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")).select("kind", "identity", "surrogate")
        done = settled(won if done is None else done.union(won))
        open_ = settled(fresh.join(done, ["kind", "identity"], "left_anti"))
        attempt += 1
        if attempt == TRIES and not open_.isEmpty():
            exchanged = settled(_exchanged(open_.where(F.col("kind").isin("number", "phone", "ip")), done))
            done = settled(done.join(exchanged, ["kind", "identity"], "left_anti").unionByName(exchanged))
            open_ = settled(open_.join(done, ["kind", "identity"], "left_anti"))
        if open_.isEmpty():
            return done


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in the text replaced, and n_replaced (long), the number of places.

    Finds e-mail and IP addresses, phone, card and identity numbers, and names that follow
    a title somewhere in the text; a person who never has a title there is not found.
    Given and family names have surrogates of their own.  ``key`` decides the surrogates; with another key they can't be linked.  Null
    and empty texts stay as they are.  Ids must be unique; rows with a null id are
    dropped from the search and returned unchanged.  A column n_replaced is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_replaced")
    mentions = settled(
        docs.where(F.col("text").rlike(HINT) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), "text")
        .mapInPandas(_mentions, "doc_id long, kind string, identity string, gender string")
    )
    # one gender for each given name, so that titles don't split a person
    genders = mentions.groupBy("kind", "identity").agg(F.max("gender").alias("gender"))
    given = F.col("kind") == "given"
    names = genders.select("kind", F.when(given, F.concat_ws(":", "gender", "identity")).otherwise(F.col("identity")).alias("identity"))
    names = assign_surrogates(settled(names), key)
    names = settled(names.withColumn("identity", F.when(given, F.substring_index("identity", ":", -1)).otherwise(F.col("identity"))))
    by_doc = settled(
        joined(mentions, names, ["kind", "identity"])
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "identity"), "surrogate"))).alias("_new"))
    )

    @F.pandas_udf("text string, n long")
    def replaced(texts: pd.Series, new: pd.Series) -> pd.DataFrame:
        out = []
        for text, names in zip(texts, new):
            if names is None or text is None:
                out.append((text, 0))
                continue
            names, parts, at, places, named = dict(names), [], 0, 0, False
            for start, end, kind, identity, _ in entities(text):
                # the names of one person are one place
                places += not (named and kind in ("given", "family") and text[at:start] in (" ", ". "))
                named = kind in ("given", "family")
                parts += [text[at:start], in_form(text[start:end], kind, names[f"{kind}:{identity}"])]
                at = end
            out.append(("".join(parts) + text[at:], places))
        return pd.DataFrame(out, columns=["text", "n"])

    return (
        joined(docs, by_doc, ["doc_id"], "left")
        .withColumn("_done", F.when(F.col("_new").isNotNull(), replaced("text", "_new")))
        .withColumn("text", F.coalesce("_done.text", "text"))
        .withColumn("n_replaced", F.coalesce("_done.n", F.lit(0)).cast("long"))
        .drop("_new", "_done")
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: bytes = b"documents") -> DataFrame:
    """Every document with its personal data replaced."""
    return with_surrogates(read_table(spark, data_dir, "documents"), key).select("doc_id", "text", "n_replaced")

"""Replacing personal data by consistent stand-ins."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.llm.staging import written

#: Forms of address by the gender they state; the names after them are personal data.
TITLES = {
    "f": "Mrs Ms Miss Frau Madame Mme Señora Sra Signora Госпожа Κυρία",
    "m": "Mr Herr Monsieur Señor Sr Signor Господин Κύριος",
    "n": "Dr Prof",
}
#: Syllables for invented names, and their endings by gender.
SYLLABLES = {
    "latin": ("ba be bi bo da de do fa fe ga ka ke la le li lo ma me mi mo na ne ni no ra re ri ro sa se ta te to va ve vi", {"f": "lia na ra sa", "m": "dor len mar ton", "n": "ber dal man son"}),
    "cyrillic": ("ба бе бо ва ве ви да де до ка ко ла ле ли ма ме ми на не ни ра ре ро са се та те", {"f": "лия на ра са", "m": "дор лен мар тон", "n": "бер дал ман сон"}),
    "greek": ("βα βε γα δα δε δο κα κο λα λε λι μα με μι να νε νι ρα ρε ρο σα σε τα τε", {"f": "λια να ρα σα", "m": "δος λης μας τος", "n": "βας δης κας νος"}),
}
GENDER = {title.lower(): gender for gender, titles in TITLES.items() for title in titles.split()}
NAME = r"[^\W\d_]+(?:['’-][^\W\d_]+)*"
#: Usual ways to write a phone number. Dates, and groups of three that read as an amount of money or end in 000, are none.
PHONE = "|".join([
    r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}(?:\d?[ .-]?\d{3,4}|[ .-]\d\d[ .-]\d\d)\b",  # +1 (743) 555-3824, 8 (495) 123-45-67
    r"(?<!\w)\(0\d{1,4}\)[ ./-]?\d{2,8}(?:[ -]?\d{2,4}){1,4}\b",  # (0711) 12345
    r"(?<!\w)(?:\+|00(?=[1-9])(?!\d{14}))(?=(?:[ ()./-]{0,3}\d){7})\d{1,3}[ ./-]?(?:\(0\)[ ./-]?)?(?:\d[ ./-])?\d{2,4}(?:[ ./-]?\d{2,4}){1,5}\b",  # +49 (0)30 1234567
    r"(?<!\w)(?<!\d[.,:/-])(?!\d\d[ ./-]\d\d[ ./-](?:19|20)\d\d\b|\d\d[./](?:19|20)\d\d\b)(?=0[1-9](?:[ /-]{0,3}\d){7})"
    r"0\d{1,4}(?: ?[/-] ?| )\d{2,8}(?:[ -]\d{2,4}){0,4}\b",  # 030 1234567, 06 12 34 56 78
    r"(?<!\w)(?<!\d[.,:/-])0[1-9](?:\.\d\d){4}\b(?!\.\d)",  # 06.12.34.56.78
    r"(?<![\w.,-])(?<!ISBN )(?<!ISBN: )(?<!-10: )0[1-9]\d{8,10}(?![\w-]|[.,]\d)",  # 0612345678
    r"\b\d{3}[ .-]\d{3}[ .-](?:\d{4}|\d\d[ .-]\d\d)\b",  # 743 555 3824
    r"(?<!\w)(?<!\d[ .,:/-])(?:[6-9]\d\d \d\d|[89]\d \d{3}) \d\d \d\d\b",  # 612 34 56 78, 91 234 56 78
    r"(?<!\w)(?<!\d[ .,:/-])(?<![$€£])(?<![$€£] )[6-9]\d\d \d{3} (?!000)\d{3}\b(?![ .,]\d| ?(?:[$€£%]|EUR|USD|GBP|[Ee]uro|[Dd]ollar|[Dd]ólar))",  # 612 345 678
])
#: Country codes; those not listed have three digits.
COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: Phrases before a name that stands without a form of address.
INTRODUCTIONS = r"[Mm]y name is|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|(?:Full )?[Nn]ame:|Nom:|Nombre:"
NAMED = " ".join(TITLES.values()).split()


def _any_of(*needles: str) -> Callable[[str], bool]:
    return lambda text: any(needle in text for needle in needles)


#: Patterns by kind, each with what a text must hold for it to match: most texts hold little of it, and a search is as
#: slow as it has patterns.
PARTS = [
    (_any_of("@"), r"(?P<email>[\w.+-]+@\w[\w-]*(?:\.\w[\w-]*)+)"),
    (re.compile(r"[0-9A-Fa-f]{32}").search, r"(?P<secret>\b[0-9A-Fa-f]{32,}\b)"),
    (
        _any_of("AKIA", "gho_", "ghp_", "ghs_", "ghu_", "ghr_", "sk-", "xox"),
        r"(?P<apikey>\b(?:AKIA[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{36,}|sk-[0-9A-Za-z_-]{20,}|xox[abprs]-[0-9A-Za-z-]{10,}))",
    ),
    (re.compile(r"[A-Z]{2}\d\d[ 0-9A-Z]").search, r"(?P<iban>\b[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)\b)"),
    (
        lambda text: "::" in text or text.count(":") > 6,
        r"(?P<ipv6>(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:]))",
    ),
    (re.compile(r"\d(?:[ ()./+-]{0,3}\d){5}|\d\.\d+\.\d").search, "|".join([
        r"(?P<ssn>(?<![\w.-])(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))",
        r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))",
        rf"(?P<phone>(?=[\d+(])(?:{PHONE}))",
        r"(?P<card>(?<![\w.-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]))",
    ])),
    (
        _any_of(*NAMED, "name is", "heiße", "appelle", "llamo", "ame:", "Nom:", "Nombre:"),
        rf"\b(?:(?P<title>{'|'.join(NAMED)})\b\.?|{INTRODUCTIONS})[ ](?P<name>{NAME}(?:[ ]{NAME})?)",
    ),
]
NUMBERS = ("phone", "card")
EXACT = ("apikey", "iban")  # capitals count


class Finder:
    """Personal data in a text, as ``(start, end, kind, value)`` in the order of the text.

    ``value`` is the same for all spellings of one entity: digits only for
    numbers (of a phone number those after the country code and leading
    zeros), lower case for all else. The parts of a name count one by one,
    and later mentions of a part without the title count as well. A mention
    that states no gender has the first one that the text states for the part.
    """

    def __init__(self):
        self.patterns: dict[tuple[bool, ...], re.Pattern] = {}

    def __call__(self, text: str) -> list[tuple[int, int, str, str]]:
        found, people = [], {}
        possible = tuple(bool(holds(text)) for holds, _ in PARTS)
        if not any(possible):
            return found
        if possible not in self.patterns:
            self.patterns[possible] = re.compile("|".join(pattern for (_, pattern), is_possible in zip(PARTS, possible) if is_possible))
        for match in self.patterns[possible].finditer(text):
            if match.lastgroup == "name":
                for place, kind, part in _name_parts(match):
                    if part not in people or people[part] == _neutral(people[part]):
                        people[part] = kind
                    found.append((*place, kind, part.lower()))
            else:
                kind, value = match.lastgroup, match[0]
                value = _national(value) if kind == "phone" else re.sub(r"[ -]", "", value) if kind in ("card", "iban") else value if kind in EXACT else value.lower()
                if kind == "card" and match["gap"] and _luhn(value) or kind == "iban" and _iban_rest(value) != 1:
                    continue  # four years in a row, or a product code
                found.append((*match.span(), kind, value))
        if people:
            found = [(a, b, people[text[a:b]] if kind.startswith("name") and kind == _neutral(kind) else kind, value) for a, b, kind, value in found]
            taken = {start for start, *_ in found}
            for match in re.finditer(rf"\b(?:{'|'.join(map(re.escape, people))})\b", text):
                if match.start() not in taken and not any(a <= match.start() < b for a, b, *_ in found):
                    found.append((*match.span(), people[match[0]], match[0].lower()))
        return sorted(found)


def _national(phone: str) -> str:
    """Digits of a phone number as dialled within its country, without leading zeros."""
    digits = re.sub(r"\D", "", phone.replace("(0)", ""))
    if "(" in phone.replace("(0)", ""):
        digits = re.sub(r"\D", "", phone[phone.rindex("("):])
    elif phone.startswith(("+", "00")):
        digits = digits.removeprefix("00")
        digits = digits[COUNTRY.match(digits).end():]
    return digits.lstrip("0") or digits


def _name_parts(match: re.Match) -> Iterator[tuple[tuple[int, int], str, str]]:
    parts = [part for part in re.finditer(r"\S+", match["name"]) if part[0][0].isupper()]
    if parts and parts[0].start() == 0:
        for part in parts:
            first = match.start("name")
            given = len(parts) > 1 and part is parts[0]
            yield (first + part.start(), first + part.end()), f"name {GENDER[match['title'].lower()] if given and match['title'] else 'n'} {_script(part[0])}", part[0]


def _neutral(kind: str) -> str:
    """The kind of a name without the gender."""
    return re.sub("^name [fm]", "name n", kind)


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def entity(kind: str, value: str, key: bytes) -> tuple[str, str]:
    """What stands for an entity in working tables: its keyed digest, and the form that its stand-in must have."""
    digest = hashlib.blake2b(f"{_neutral(kind)}\n{value}".encode(), key=key, digest_size=16).hexdigest()
    if kind == "email":
        local, domain = value.rsplit("@", 1)
        return digest, f"{len(local)} {hashlib.blake2b(domain.encode(), key=key, digest_size=5).hexdigest()}"
    if kind == "card":
        return digest, f"{len(value)} {value[0]} {_luhn(value)}"
    if kind == "apikey":
        prefix = re.match(r"AKIA|gh._|sk-|xox.-", value)[0]
        return digest, f"{len(value)} {prefix}"
    return digest, f"{len(value)} {value[:2]}" if kind == "iban" else str(len(value)) if kind in ("phone", "secret") else ""


def stand_in(kind: str, digest: str, form: str, key: bytes, attempt: int = 0) -> str:
    """The invented value for an :func:`entity`: of its kind and form, and always the same for one key.

    Later attempts are longer where the form allows it, so there are always
    enough of them.
    """
    seed = int.from_bytes(hashlib.blake2b(f"{kind}\n{digest}\n{attempt}".encode(), key=key, digest_size=64).digest())
    size, _, rest = form.partition(" ")

    def pick(choices):
        nonlocal seed
        if seed < 1 << 16:
            seed = int.from_bytes(hashlib.blake2b(f"{seed}\n{digest}\n{attempt}".encode(), key=key, digest_size=64).digest())
        seed, at = divmod(seed, len(choices))
        return choices[at]

    def some(choices, count: int) -> str:
        return "".join(pick(choices) for _ in range(count))

    digits, hexadecimal, letters = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    if kind == "email":
        return f"{some(letters, max(6, int(size)) + attempt)}@{rest}.example"  # a domain that can't exist, one for each real one
    if kind == "ip":
        return ".".join(str(1 + pick(range(254))) for _ in range(4))
    if kind == "ipv6":
        return "2001:db8:" + ":".join(some(hexadecimal, 4) for _ in range(6))  # the range for examples
    if kind == "ssn":
        return f"9{some(digits, 2)}-{some(digits, 2)}-{some(digits, 4 + attempt // 8)}"  # never given to anyone
    if kind == "card":
        first, check = rest.split(" ")
        body = first + some(digits, int(size) - 2)
        return body + str((int(check) - _luhn(body + "0")) % 10)
    if kind == "phone":
        return pick("23456789") + some(digits, int(size) - 1 + attempt // 8)
    if kind == "iban":
        body = some(digits, int(size) - 4)
        return f"{rest}{98 - _iban_rest(f'{rest}00{body}'):02d}{body}"
    if kind == "apikey":
        return rest + some(digits + letters.upper() if rest == "AKIA" else digits + letters, int(size) - len(rest))
    if kind.startswith("name"):
        syllables, endings = SYLLABLES[kind[7:]]
        return "".join(pick(syllables.split()) for _ in range(3 + attempt)) + pick(endings[kind[5]].split())
    return some(hexadecimal, int(size))


def _luhn(digits: str) -> int:
    """Check sum of a card number; 0 if it is valid."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_rest(iban: str) -> int:
    """Remainder of an account number's check; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _dressed(new: str, old: str, kind: str) -> str:
    """``new`` with the punctuation or the capitals of the text it replaces."""
    if kind in NUMBERS:
        prefix = re.sub(r"\D", "", old)[:-len(new)]  # country code and leading zeros stay
        digits = iter(prefix + new)
        return "".join(next(digits, "") if c.isdigit() else c for c in old) + "".join(digits)
    if kind == "iban" and " " in old:
        return " ".join(new[i:i + 4] for i in range(0, len(new), 4))
    if kind in EXACT:
        return new
    return new.upper() if old.isupper() and len(old) > 1 else new.capitalize() if kind.startswith("name") else new


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` of every document, its personal data replaced.

    Found are e-mail and IP addresses, phone, card, account and social
    security numbers, API keys and long hexadecimal secrets, and names after a
    form of address or an introduction. One entity has the same stand-in in
    all documents, whatever its spelling; stand-ins depend on ``key`` and keep
    kind, format, script and the gender that a title states. A name without a
    stated gender takes the one that other documents state for it, unless they
    state both. No two entities share a stand-in and none equals a real entity
    of the documents: such stand-ins are drawn again, longer each time, until
    none is left. Null texts stay null.

    Working tables hold keyed digests of the entities, never their values.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("array<struct<kind string, digest string, form string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder()
        for texts in batches:
            mentions = [sorted({(kind, *entity(kind, value, secret)) for _, _, kind, value in finder(text or "")}) for text in texts]
            yield pd.Series([[dict(zip(("kind", "digest", "form"), mention)) for mention in some] for some in mentions], dtype=object)

    document = F.coalesce("doc_id", F.xxhash64("text"))
    mentions = written(docs.select(document.alias("document"), F.explode(found("text")).alias("entity")).select("document", "entity.*"), "mentions")
    entities = written(_with_stated_gender(mentions.drop("document").distinct()), "entities")
    redrawn = _redrawn(entities.select(F.col("drawn_as").alias("kind"), "digest", "form").distinct(), secret)
    changed = entities.join(redrawn.withColumnRenamed("kind", "drawn_as"), ["drawn_as", "digest"], "left").where("attempt > 0 or drawn_as <> kind")
    attempts = written(
        mentions.join(changed.drop("form"), ["kind", "digest"]).groupBy("document")
        .agg(F.collect_set(F.struct("kind", "digest", "drawn_as", F.coalesce("attempt", F.lit(0)).alias("attempt"))).alias("attempts")), "attempts",
    )

    @F.pandas_udf("text string, n_replaced int")
    def replaced(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        finder = Finder()
        for texts, attempts in batches:
            rows = []
            for text, changed in zip(texts, attempts):
                again = {(x["kind"], x["digest"]): (x["drawn_as"], x["attempt"]) for x in changed} if changed is not None else {}
                parts, at, entities = [], 0, finder(text or "")
                for start, end, kind, value in entities:
                    digest, form = entity(kind, value, secret)
                    drawn_as, attempt = again.get((kind, digest), (kind, 0))
                    parts += [text[at:start], _dressed(stand_in(drawn_as, digest, form, secret, attempt), text[start:end], kind)]
                    at = end
                rows.append((text and "".join([*parts, text[at:]]), len(entities)))
            yield pd.DataFrame(rows, columns=["text", "n_replaced"])

    rows = docs.select("doc_id", "text", document.alias("document")).join(attempts, "document", "left")
    return rows.select("doc_id", replaced("text", "attempts").alias("new")).select("doc_id", "new.*")


def _with_stated_gender(entities: DataFrame) -> DataFrame:
    """``entities`` and ``drawn_as``: the kind, for a name without a gender the only gendered kind it has elsewhere."""
    neutral = F.regexp_replace("kind", "^name [fm]", "name n")
    stated = F.collect_set(F.when(F.col("kind") != neutral, F.col("kind"))).over(Window.partitionBy("digest"))
    return entities.withColumn("drawn_as", F.when((F.col("kind") == neutral) & (F.size(stated) == 1), F.get(stated, F.lit(0))).otherwise(F.col("kind")))


def _redrawn(entities: DataFrame, secret: bytes) -> DataFrame:
    """``kind, digest, attempt`` of the entities whose first stand-in was taken."""

    @F.pandas_udf("new string, new_digest string")
    def draw(kinds: pd.Series, digests: pd.Series, forms: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        new = [stand_in(kind, digest, form, secret, attempt) for kind, digest, form, attempt in zip(kinds, digests, forms, attempts)]
        return pd.DataFrame({"new": new, "new_digest": [entity(kind, value, secret)[0] for kind, value in zip(kinds, new)]})

    def with_draws(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_drawn", draw("kind", "digest", "form", "attempt")).select("kind", "digest", "form", "attempt", "_drawn.*")

    drawn = written(with_draws(entities.withColumn("attempt", F.lit(0))), "stand_ins")
    while True:
        shared = drawn.groupBy("kind", "new").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        taken = drawn.join(shared, ["kind", "new"]).where("digest <> first").select("kind", "digest")
        real = drawn.join(drawn.select(F.col("digest").alias("new_digest")).distinct(), "new_digest", "left_semi").select("kind", "digest")
        again = written(taken.union(real).distinct(), "taken")
        if again.isEmpty():
            return drawn.where("attempt > 0").select("kind", "digest", "attempt")
        next_draw = drawn.join(again, ["kind", "digest"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        drawn = written(drawn.join(again, ["kind", "digest"], "left_anti").unionByName(with_draws(next_draw.drop("new", "new_digest"))), "stand_ins")

"""Made-up stand-ins for personal data.

E-mail and IP addresses, phone and card numbers and personal names are replaced
by values of the same kind and form, derived from a secret key: the same entity
gets the same stand-in everywhere, and two entities never share one. A name's
stand-in has its gender and script. No stand-in is the real value of another
entity in the texts.

A name is found by its given name, a title before it (``Frau``, ``Dr``) or words that
introduce a person (``Dear``, ``my name is``). Once a full name is found in a text, its
parts are replaced there wherever they stand alone. A full name with an unlisted given
name and nothing that introduces it is not found.

Everything here is Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.spans import between, matches, woven
from ticketflow.llm.tables import numbered, written

#: Given names by script and gender; each list also serves as the pool of stand-ins.
GIVEN = {
    ("latin", "f"): "Anna Maria Laura Julia Sarah Emma Claire Sophie Elena Carmen Ingrid Helga Alice Mary Linda Susan".split(),
    ("latin", "m"): "Peter Thomas Michael David James Robert John Paul Carlos Miguel Pierre Jacques Hans Klaus Karl Frank".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
    ("cyrillic", "m"): "Иван Пётр Алексей Сергей Дмитрий Николай Михаил Андрей".split(),
}
#: Syllables of invented surnames by script: beginnings, middles, ends.
SURNAMES = {
    "latin": ("Bar Cal Dor Fen Gar Hol Kes Lam Mar Nor Pel Ros Sol Tal Ver Wil".split(), "ba de fi go la me ni ra".split(), "berg den feld lin man ner son ter".split()),
    "cyrillic": ("Бар Вол Гор Дан Зар Кор Лом Мар".split(), "ба ве ди ло ма не ри та".split(), "нин рин лин син дин мин тин вин".split()),
}
EMAIL = r"[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"\+[0-9]{1,3}[ (.-]+[0-9][0-9 ().-]{5,}[0-9]"
#: Numbers without a country code: (212) 555-0123, 212-555-0123, 030 1234567.
NATIONAL = r"(?<![0-9.+/-])(?:\([0-9]{2,5}\) ?[0-9]{3,4}[ .-]?[0-9]{3,5}|[2-9][0-9]{2}(?<dash>[.-])[0-9]{3}\k<dash>[0-9]{4}|0[1-9][0-9]{1,3}[ /-][0-9]{5,8})(?![0-9./-]*[0-9])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
#: Words before a name, by the gender they tell.
TITLES = {
    "f": "Mrs Ms Miss Frau Madame Mme Señora Sra Doña Госпожа".split(),
    "m": "Mr Mister Herr Herrn Monsieur Señor Sr Don Господин".split(),
    "": "Dr Prof".split(),
}
#: Words that introduce a person.
OPENINGS = ["Dear", "Liebe", "Lieber", "Chère", "Cher", "Querida", "Querido", "[Mm]y name is", "[Ii]ch heiße", "[Mm]ein Name ist", "[Jj]e m'appelle", "[Mm]e llamo", "[Мм]еня зовут"]
#: Who is greeted without a name.
NOBODY = "Sir Madam Sirs All Team Customer Customers Colleague Colleagues Friend Friends Kollegen Kunden Freunde".split()
GIVEN_NAMES = "|".join(n for names in GIVEN.values() for n in names)
WORD = r"\p{Lu}[\p{L}'’]*\p{Ll}(?:-\p{Lu}\p{L}+)*"
TITLE = rf"(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.? "
#: What stands before a name and is no part of it.
LEAD = rf"(?:(?:{'|'.join(OPENINGS)}) )?(?:{TITLE}){{0,2}}"
INTRODUCED = rf"(?:(?:{'|'.join(OPENINGS)}) (?:{TITLE}){{0,2}}|(?:{TITLE}){{1,2}})(?!(?:{'|'.join(NOBODY)})(?!\p{{L}})){WORD}(?: {WORD}){{0,2}}"
NAME = rf"(?<!\p{{L}})(?:{INTRODUCED}|(?:{GIVEN_NAMES}) {WORD})(?!\p{{L}})"
ENTITY = "|".join([EMAIL, PHONE, ADDRESS, CARD, NATIONAL, NAME])
#: Every entity has a digit, an at sign, a given name or an introduction; texts without any are dismissed by this cheaper look.
HINT = rf"[0-9@]|(?<!\p{{L}})(?:(?:{GIVEN_NAMES}|{'|'.join(OPENINGS)}) |{TITLE})"


def _text_pattern() -> Column:
    """The pattern of entities for one text: those of any text, and each part of the full names found in it."""
    names = F.transform(matches("text", NAME), lambda n: F.regexp_replace(n, f"^{LEAD}", ""))
    parts = F.flatten(F.transform(F.filter(names, lambda n: n.contains(" ")), lambda n: F.split(n, " ")))
    parts = F.array_distinct(F.filter(parts, lambda p: F.length(p) > 2))
    alone = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), F.array_join(parts, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(parts) > 0, alone).otherwise(F.lit(ENTITY))


def _kind(value: str) -> Column:
    column = F.col(value)
    return (
        F.when(column.contains("@"), "email")
        .when(column.startswith("+") | column.rlike(f"^(?:{NATIONAL})$"), "phone")
        .when(column.rlike(r"\p{L}"), "name")
        .when(column.rlike(rf"^{ADDRESS}$"), "address")
        # Times and long ids have as many digits as card numbers, but rarely the right check digit.
        .when(F.call_function("luhn_check", F.regexp_replace(column, "[^0-9]", "")), "card")
    )


def _identity(kind: str, value: str) -> Column:
    """What two spellings of one entity have in common."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    bare = _bare(value)
    # A part of a name that stands alone means the first full name of the text that has it.
    whole = F.coalesce(F.get(F.filter("full_names", lambda n: F.array_contains(F.split(n, " "), bare)), F.lit(0)), bare)
    return (
        F.when(F.col(kind).isin("phone", "card"), digits)
        .when(F.col(kind) == "email", F.lower(value))
        .when((F.col(kind) == "name") & ~bare.contains(" "), whole)
        .when(F.col(kind) == "name", bare)
        .when(F.col(kind).isNotNull(), F.col(value))
    )


def _bare(value: str | Column) -> Column:
    """A name without the title or greeting before it."""
    return F.regexp_replace(value, f"^{LEAD}", "")


def _gender(value: str) -> Column:
    """The gender that a title before the name tells."""
    lead = F.regexp_extract(value, f"^{LEAD}", 0)
    told = {g: lead.rlike(rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.? ") for g, titles in TITLES.items() if g}
    return F.when(told["f"], "f").when(told["m"], "m")


def _picked(choices: list[str], at: int) -> Column:
    """One of the choices by two digits of the hash in ``_hash``."""
    number = F.conv(F.substring("_hash", at, 2), 16, 10).cast("int") % len(choices)
    return F.array(*map(F.lit, choices))[number]


def _stand_in(key: str) -> Column:
    """A value of the same kind for ``identity``; expects the keyed hash in ``_hash``."""
    stream = F.translate("_hash", "abcdef", "294618")
    number = F.length("identity")
    octets = [F.conv(F.substring("_hash", 1 + 2 * i, 2), 16, 10) for i in range(4)]
    local = F.regexp_extract("identity", "^[^@]*", 0)
    letters = F.translate(F.substring("_hash", 9, 56), "0123456789", "ghijkmnprs")
    # Letters stay letters, digits digits and signs themselves.
    spelled = F.transform(
        F.split(local, ""),
        lambda c, i: F.when(c.rlike("[0-9]"), F.substring(stream, i % 50 + 9, F.lit(1)))
        .when(c.rlike(r"\p{L}"), F.substring(letters, i % 50 + 1, F.lit(1)))
        .otherwise(c),
    )
    given = F.regexp_extract("identity", r"^\S+", 0)
    listed = F.lit(None).cast("string")
    for (_, gender), names in GIVEN.items():
        listed = F.when(given.isin(names), gender).otherwise(listed)
    # Without a listed name or a title the ending decides.
    gender = F.coalesce(listed, "gender", F.when(given.rlike("[aeая]$"), "f").otherwise("m"))
    cyrillic = F.col("identity").rlike(r"\p{IsCyrillic}")
    name = F.lit(None).cast("string")
    for (script, its_gender), names in GIVEN.items():
        first, middle, last = SURNAMES[script]
        # A further middle syllable per attempt: the stand-ins never run out.
        surname = F.concat(_picked(first, 3), F.array_join(F.array_repeat(_picked(middle, 5), F.col("attempt") + 1), ""), _picked(last, 7))
        invented = F.when(F.col("identity").contains(" "), F.concat_ws(" ", _picked(names, 1), surname)).otherwise(surname)
        name = F.when((cyrillic == (script == "cyrillic")) & (gender == its_gender), invented).otherwise(name)
    digits = F.concat(F.substring("identity", 1, 1), F.substring(stream, F.lit(2), number - 1))
    body = F.substring(digits, F.lit(1), number - 1)
    checks = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d)))
    return (
        F.when(F.col("kind") == "email", F.concat(F.array_join(spelled, ""), F.lit("@"), F.substring("_hash", 1, 8), F.lit(".example")))
        .when(F.col("kind") == "address", F.concat_ws(".", *octets))
        .when(F.col("kind") == "name", name)
        .when(F.col("kind") == "card", F.concat(body, F.get(checks, F.lit(0))))
        .otherwise(digits)
    )


def assign(entities: DataFrame, key: str) -> DataFrame:
    """A stand-in for each distinct ``kind, identity``: no two alike and none that is a real value.

    A column ``gender`` (``f``, ``m`` or null) may tell the gender of names.
    Where two entities draw the same stand-in, or one draws a real value, all but
    one draw again until no clash is left.
    """
    gender = F.max("gender") if "gender" in entities.columns else F.lit(None).cast("string")
    state = entities.groupBy("kind", "identity").agg(gender.alias("gender")).withColumn("attempt", F.lit(0))
    while True:
        drawn = state.withColumn("_hash", F.sha2(F.concat_ws("|", F.lit(key), "kind", "identity", "attempt"), 256))
        drawn = written(drawn.withColumn("stand_in", _stand_in(key)).drop("_hash"), "stand-ins")
        owners = drawn.groupBy("kind", "stand_in").agg(
            F.min(F.struct("attempt", "identity")).alias("owner"), F.count("*").alias("drawn_by")
        )
        real = drawn.select("kind", F.col("identity").alias("stand_in"), F.lit(True).alias("real"))
        clashes = owners.join(real, ["kind", "stand_in"], "left").where("drawn_by > 1 or real")
        if clashes.isEmpty():
            return drawn.select("kind", "identity", "stand_in")
        checked = drawn.join(clashes, ["kind", "stand_in"], "left")
        lost = F.col("real").isNotNull() | (F.col("owner.identity") != F.col("identity"))
        state = checked.select("kind", "identity", "gender", (F.col("attempt") + F.coalesce(lost, F.lit(False)).cast("int")).alias("attempt"))


def _written_like(value: str, stand_in: str) -> Column:
    """The stand-in in the form of this occurrence: its separators, its capitals, or its title and part of the name."""

    def nth(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(F.col(value), F.lit(1), i + 1), "[^0-9]", ""))

    filled = F.transform(
        F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(F.col(stand_in), nth(i), F.lit(1))).otherwise(c)
    )
    shouted = (F.col("kind") == "email") & (F.col(value) == F.upper(value))
    bare, parts = _bare(value), F.split(stand_in, " ")
    at = F.when(bare == F.regexp_extract("identity", r"^\S+", 0), 1).otherwise(-1)
    name = F.when(bare == F.col("identity"), F.col(stand_in)).otherwise(F.element_at(parts, at))
    return (
        F.when(F.col("kind").isin("phone", "card"), F.array_join(filled, ""))
        .when(F.col("kind") == "name", F.concat(F.regexp_extract(value, f"^{LEAD}", 0), name))
        .when(shouted, F.upper(stand_in))
        .otherwise(F.col(stand_in))
    )


def replace(documents: DataFrame, key: str) -> DataFrame:
    """The documents with stand-ins for all personal data, and ``n_replaced``.

    Texts without personal data, null and empty ones stay as they are and take no
    part in any join. Ids may be null or repeated.
    """
    has = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    rows = numbered(documents.where(has).withColumn("_pattern", _text_pattern()), copy=True)
    pattern = F.col("_pattern")
    found = rows.select("_row_id", matches("text", pattern).alias("values"))
    full_names = F.filter(F.transform("values", _bare), lambda n: n.rlike(rf"^{WORD}(?: {WORD})+$"))
    found = found.select("_row_id", full_names.alias("full_names"), F.posexplode("values").alias("ordinal", "value"))
    found = found.withColumn("kind", _kind("value")).withColumn("identity", _identity("kind", "value")).drop("full_names")
    found = written(found.withColumn("gender", _gender("value")), "entities")
    placed = found.join(assign(found.where("kind is not null"), key), ["kind", "identity"], "left")
    # Matches that turned out to be no personal data stay as they are.
    filler = F.coalesce(_written_like("value", "stand_in"), F.col("value"))
    placed = placed.select("_row_id", "kind", F.struct("ordinal", filler.alias("stand_in")).alias("_one"))
    placed = placed.groupBy("_row_id").agg(F.sort_array(F.collect_list("_one")).alias("_all"), F.count("kind").cast("int").alias("n_replaced"))
    text = woven(between("text", pattern), F.col("_all.stand_in"))
    changed = rows.join(placed, "_row_id").withColumn("text", text)
    columns = [*documents.columns, "n_replaced"]
    return changed.select(*columns).union(documents.where(~has).withColumn("n_replaced", F.lit(0)).select(*columns))

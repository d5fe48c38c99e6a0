"""Replace personal data and secrets by consistent stand-ins.

Found are e-mail addresses, phone numbers, IP addresses, card numbers, hexadecimal secrets, and names after a
form of address. A stand-in is drawn from a keyed hash of what it replaces and looks alike: digits
stay digits, letters keep their case and script (Latin, Greek, Cyrillic), punctuation, country codes and
domain endings stay, and names keep the gender that the form of address tells. Letter case aside, the same
value gets the same stand-in everywhere. Given and family names have their own, and once a text has a name
after a form of address, its parts are replaced wherever they stand in that text, so mentions of one person
still match. Given names are drawn from short lists and may share a stand-in, as people share given names. Of all
other values no two share one, and no stand-in is a value of the corpus: such draws are repeated.

Null and empty texts stay as they are. Every input row gives one result row. Without the key the values
cannot be recomputed; keep it apart from the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import small, stored, table

#: Kind of value to its pattern, tried in this order.
PATTERNS: dict[str, str] = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "phone": r"(?<![\p{N}+])\+\p{N}{1,3}[ .-]?\(?\p{N}{1,4}\)?(?:[ .-]?\p{N}{2,4}){2,4}(?!\p{N})",
    # Without + and country code: not a year in brackets, and not a date.
    "national": r"(?<![\p{L}\p{N}+(.-])(?:(?!\((?:19|20)\p{N}{2}\))\(\p{N}{2,5}\)[ .-]?\p{N}{2,4}(?:[ .-]\p{N}{2,4}){1,3}|\p{N}{3}[ .-]\p{N}{3}[ .-]\p{N}{4}|"
    r"(?!\p{N}{2}[/-]\p{N}{2}[/-]\p{N}{4})(?=(?:[ /-]?\p{N}){9})0\p{N}{1,4}(?:[ /-]\p{N}{2,8}){1,4})(?!\p{N}|[.-]\p{N})",
    "ip": r"(?<![\p{N}.])\p{N}{1,3}(?:\.\p{N}{1,3}){3}(?![\p{N}]|\.\p{N})",
    "card": r"(?<!\p{N})\p{N}{4}(?:[ -]?\p{N}{4}){2}[ -]?\p{N}{1,7}(?!\p{N})",
    "secret": r"(?<![0-9a-zA-Z])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9a-zA-Z])",
    "man": r"(?<=\b(?:Mr|Mr\.|Sir|Herr|Herr Dr\.|Herr Prof\.|Señor|Monsieur|Господин|Κύριος) )\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
    "woman": r"(?<=\b(?:Mrs|Mrs\.|Ms|Ms\.|Miss|Frau|Frau Dr\.|Frau Prof\.|Señora|Madame|Госпожа|Κυρία) )\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
    "person": r"(?<=\b(?:Dr|Dr\.|Prof|Prof\.|Professor|Doctor|Доктор|Профессор) )\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
NAMES = ("man", "woman", "person")
ANY = "|".join(PATTERNS.values())
#: Every pattern needs a digit, an at sign or one of these words.
TITLES = ("Mr", "Ms", "Miss", "Sir", "Dr", "Prof", "Doctor", "Доктор", "Профессор", "Herr", "Frau", "Señor", "Monsieur", "Madame", "Господин", "Госпожа", "Κύριος", "Κυρία")

GIVEN_NAMES = {
    ("man", "latin"): "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noah Oscar Paul",
    ("woman", "latin"): "Anna Berta Clara Diana Emma Flora Greta Helena Irene Julia Karla Laura Maria Nora Olivia Paula",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Юрий",
    ("woman", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Кира Лидия Мария Нина Ольга Полина Раиса Юлия",
    ("man", "greek"): "Ανδρέας Γιώργος Δημήτρης Κώστας Λεωνίδας Μιχάλης Νίκος Πέτρος",
    ("woman", "greek"): "Άννα Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
}
#: Draws of a value's own length that are tried before longer ones.
LONGER_AFTER = 4
#: Letters that stand in for letters of the same script.
ALPHABETS = {"a-z": "abcdefghijklmnopqrstuvwxyz", "α-ω": "αβγδεζηθικλμνξοπρστυφχψω", "а-я": "абвгдежзийклмнопрстуфхцчшщыэюя"}


def _draw(digest: Column, place: Column, size: int | Column) -> Column:
    """A number below ``size`` from two bytes of a digest's hex digits."""
    return (F.conv(F.substr(digest, (place % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int") % size).cast("int")


def _alike(value: Column, digest: Column, hexadecimal: bool = False) -> Column:
    """The value with every digit and letter replaced by another of its kind."""

    def character(c: Column, i: Column) -> Column:
        out = F.when(c.rlike(r"\p{N}"), _draw(digest, i, 10).cast("string"))
        for letters, alphabet in ({"a-f": "abcdef"} if hexadecimal else ALPHABETS).items():
            other = F.substr(F.lit(alphabet), _draw(digest, i, len(alphabet)) + 1, F.lit(1))
            out = out.when(c.rlike(f"[{letters}]"), other).when(c.rlike(f"[{letters.upper()}]"), F.upper(other))
        if not hexadecimal:  # letters with accents
            out = out.when(c.rlike(r"\p{IsLatin}"), F.substr(F.lit(ALPHABETS["a-z"]), _draw(digest, i, 26) + 1, F.lit(1)))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), character), "")


def _given(value: Column, kind: Column, key: str) -> Column:
    """Another given name of the same gender, if it is known, and script."""
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), F.lit("given"), F.lower(value)), 512)
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    lists = [F.when((script == s) & (kind == k), F.array(*map(F.lit, n.split()))) for (k, s), n in GIVEN_NAMES.items()]
    either = [F.when(script == s, F.array(*map(F.lit, f"{n} {GIVEN_NAMES['woman', s]}".split()))) for (k, s), n in GIVEN_NAMES.items() if k == "man"]
    names = F.filter(F.coalesce(*lists, *either), lambda n: F.lower(n) != F.lower(value))
    return F.get(names, _draw(digest, F.lit(30), F.size(names)))


def stand_in(value: Column, kind: Column, key: str, attempt: int) -> Column:
    """The draw for a value: the same for the same key, kind, value and attempt.

    Short values run out of free stand-ins of their length, so every ``LONGER_AFTER`` attempts the draw gets a character longer.
    """
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), kind, F.lower(value), F.lit(str(attempt))), 512)
    country = F.regexp_extract(value, r"^\+\p{N}{1,3}(?=[ .(-])", 0)
    ending = F.regexp_extract(value, r"(?:\.[^.@]+){1,2}$", 0)
    local = F.substr(value, F.lit(1), F.length(value) - F.length(ending))
    if attempt >= LONGER_AFTER:
        value, local = (F.concat(v, F.repeat(F.right(v, F.lit(1)), F.lit(attempt // LONGER_AFTER))) for v in (value, local))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(digest, i, 254) + 1).cast("string")), ".")
    return (
        F.when(kind == "email", F.concat(_alike(local, digest), ending))
        .when(kind.isin("phone", "national"), F.concat(country, _alike(F.substr(value, F.length(country) + 1), digest)))
        .when(kind == "ip", octets)
        .when(kind == "secret", _alike(value, digest, hexadecimal=True))
        .when(kind == "family", F.initcap(_alike(value, digest)))
        .otherwise(_alike(value, digest))
    )


def assign_stand_ins(values: DataFrame, key: str) -> DataFrame:
    """``value`` and its ``surrogate`` for distinct values; draws that are taken or occur in the corpus are repeated."""
    kind = F.coalesce(*[F.when(F.col("value").rlike(f"^(?:{p})$"), k) for k, p in PATTERNS.items() if k not in NAMES], F.lit("family"))
    pending = stored(values.withColumn("kind", kind).withColumn("person", F.lower("value")), "surrogate-values")
    known, assigned, attempt = pending.select(F.col("person").alias("drawn")), [], 0
    while pending.take(1):
        drawn = stored(pending.withColumn("surrogate", stand_in(F.col("value"), F.col("kind"), key, attempt)).withColumn("drawn", F.lower("surrogate")), "surrogate-draws")
        first = drawn.groupBy("drawn").agg(F.min("person").alias("owner")).join(known, "drawn", "left_anti")
        placed = stored(drawn.join(first, "drawn").filter("person = owner").select("value", "person", "drawn", "surrogate"), "surrogates")
        assigned.append(placed.select("value", "surrogate"))
        known = known.unionByName(placed.select("drawn"))
        pending = drawn.drop("surrogate", "drawn").join(placed.select("value"), "value", "left_anti")
        attempt += 1
    return reduce(DataFrame.unionByName, assigned) if assigned else pending.select("value", F.col("value").alias("surrogate"))


def with_surrogates(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The input's rows as ``row``, with ``safe_text`` and ``n_replaced``."""
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("content"))
    suspected = reduce(Column.__or__, [F.col("text").contains(t) for t in TITLES], F.col("text").rlike(r"[\p{N}@]"))
    suspected = F.coalesce(suspected, F.lit(False))
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    # The outer form: Spark would otherwise search every text once more to filter out empty lists.
    titled = [F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0))).alias(k) for k in ("man", "woman")]
    hits = rows.filter(suspected).select("content", *titled, F.explode_outer(F.array_distinct(found)).alias("value"))
    kind = F.when(F.array_contains("woman", F.col("value")), "woman").when(F.array_contains("man", F.col("value")), "man")
    # Only names consist of one or two words of letters.
    named = F.col("value").rlike(r"^\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?$")
    hits = stored(hits.select("content", "value", F.coalesce(kind, F.lit("person")).alias("title"), named.alias("named")), "personal-data").filter("value is not null")
    family = F.when(F.col("named"), F.substring_index("value", " ", -1)).otherwise(F.col("value"))
    unique = hits.select("content", family.alias("value"), "named")
    surrogates = assign_stand_ins(unique.select("value").distinct(), key)
    given = hits.filter("named and value like '% %'").select("content", F.substring_index("value", " ", 1).alias("value"), "title")
    genders = given.groupBy("value").agg(F.coalesce(F.max(F.when(F.col("title") != "person", F.col("title"))), F.lit("person")).alias("title"))  # one stand-in for a name everywhere
    given = given.select("content", "value").distinct().join(genders.select("value", _given(F.col("value"), F.col("title"), key).alias("surrogate")), "value")

    pairs = unique.groupBy("content", "value").agg(F.max("named").alias("named")).join(surrogates, "value").select("content", "value", "surrogate", "named")
    given = given.join(pairs.select("content", "value"), ["content", "value"], "left_anti")
    pairs = stored(pairs.unionByName(given.withColumn("named", F.lit(True))), "surrogate-pairs")
    maps = pairs.groupBy("content").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates"), F.max("named").alias("named"))
    if small(pairs) is not pairs:
        maps = F.broadcast(maps)
    held = rows.filter(suspected).join(maps, "content", "left").withColumns({"values": found, "between": F.split("text", ANY, -1)})

    def mapped(words: Column) -> Column:
        return F.array_join(F.transform(words, lambda w: F.coalesce(F.col("surrogates")[w], w)), "")

    def by_word(text: Column) -> Column:
        return F.split(text, r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})", -1)

    others = F.when(F.col("named"), F.transform("between", lambda b: mapped(by_word(b)))).otherwise(F.col("between"))
    mentions = F.aggregate("between", F.lit(0), lambda n, b: n + F.size(F.filter(by_word(b), lambda w: F.col("surrogates")[w].isNotNull())))
    n_replaced = F.size("values") + F.when(F.col("named"), mentions).otherwise(0)
    joined = F.zip_with(others, "values", lambda b, v: F.concat(b, F.coalesce(F.col("surrogates")[v], F.when(v.isNotNull(), mapped(by_word(v))), F.lit(""))))
    changed = held.select("row", F.array_join(joined, "").alias("safe_text"), n_replaced.cast("long").alias("n_replaced"))
    return changed.unionByName(rows.filter(~suspected).select("row", F.col("text").alias("safe_text"), F.lit(0).cast("long").alias("n_replaced")))


def document_surrogates(spark: SparkSession, sf_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with personal data and secrets replaced, and how many values were."""
    safe = with_surrogates(table(spark, sf_dir, "documents").select("doc_id", "text"), key)
    return safe.select("row.doc_id", F.col("safe_text").alias("text"), "n_replaced")

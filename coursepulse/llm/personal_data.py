"""Replacement of personal data by surrogates, all in Spark column functions.

Found are e-mail addresses, telephone numbers, IPv4 addresses, payment card, bank account
(IBAN) and US social security numbers, and the names that follow a form of address, with
every other mention of these names in the same text. The same entity gets the same
surrogate in every text and spelling, another one a different surrogate. A surrogate is derived
from a secret key and keeps type and format: separators, length and card check digit,
script and initial capital, and for given names the gender that the form of address tells.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursepulse.llm.common import checkpointed, join_frequent

FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Г-жа|Госпожа"
MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|Г-н|Господин"
_TITLE = f"(?<![\\p{{L}}-])(?:{FEMALE}|{MALE})"
_WORD = "\\p{Lu}\\p{Ll}{1,30}+"
#: Countries by the length of their bank account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(f"(?:{'|'.join(names.split())})\\d{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_LENGTHS.items())
#: Country codes of telephone numbers with one and two digits; all others have three.
_COUNTRY_CODE = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\\d{3}"
PATTERNS = {
    "email": "(?<![\\w.%+-])[\\w.%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)*\\.[A-Za-z]{2,}+",
    "iban": f"(?=[A-Z]{{2}}\\d\\d)(?<!\\w)(?:{_IBANS})(?!\\w)",
    "card": "(?<![\\d.+-])\\d{4}([ -]?)\\d{4}\\1\\d{4}\\1\\d{1,7}(?![\\d-])",
    "phone": "(?<![\\w.])(?:\\+\\d{1,3}[ .-]?)?(?:\\(\\d{3}\\)|\\d{3})[ .-]?\\d{3}[ .-]\\d{4}(?![\\d-])",
    "security": "(?=\\d{3}-)(?<![\\w.+-])(?!000|666|9)\\d{3}-(?!00)\\d{2}-(?!0000)\\d{4}(?![\\w-])",
    "abroad": "(?=\\+)(?<![\\w.+])\\+[1-9](?:[ ./()-]{0,2}\\d){7,14}(?!\\d)",
    "national": "(?=[(0])(?<![\\w.+/-])(?=(?:[ ()/-]{0,2}\\d){9,12}(?![\\w-]))\\(?0[1-9]\\d{1,4}\\)?[ /-]\\d{3,8}(?:[ -]\\d{3,6})?(?![\\w-])",
    "address": "(?<![\\w.])(?:(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)\\.){3}(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)(?![\\w]|\\.\\d)",
    "given": f"{_TITLE}\\.? {_WORD}(?= {_WORD})",
    "surname": f"(?=\\p{{Lu}}\\p{{Ll}})(?:(?<={_TITLE}\\.? )|(?<={_TITLE}\\.? \\p{{Lu}}\\p{{Ll}}{{1,30}} )){_WORD}",
}
#: One expression for all, more specific ones first; its only group is the separator of card numbers.
ANY = "|".join(PATTERNS.values())
#: Every match has one of these; a quick test that spares most texts the search.
_SIGNS = f"[@0-9]|{_TITLE}"

GIVEN_NAMES = {
    ("latin", "female"): "Ada Alma Berta Carla Clara Dora Edith Elena Emma Flora Greta Hanna Ida Irma Julia Laura Lena Lucia Maria Nora Olga Paula Rosa Vera",
    ("latin", "male"): "Adam Albert Anton Bruno Carl David Edgar Emil Felix Georg Hugo Igor Jakob Julius Karl Leon Ludwig Martin Oskar Otto Paul Robert Simon Viktor",
    ("cyrillic", "female"): "Алла Анна Вера Галина Дарья Елена Ирина Лидия Мария Нина Ольга Раиса",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Лев Максим Олег Павел Роман",
}
SYLLABLES = {"latin": "bar bel cor dan del far gar hol jen kan kel lin lor mar mel nor pel ran rin sel tam tor val wen",
             "cyrillic": "бар бел вор дан дел зар кан кел лин лор мар мел нор пел ран рин сел там тор вал вен жар"}
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _number(key: Column, at: Column | int, below: int) -> Column:
    """A number under `below` drawn from `key` for position `at`."""
    return F.pmod(F.xxhash64(key, F.lit(at).cast("int") if isinstance(at, int) else at.cast("int")), F.lit(below)).cast("int")


def _joined(words: str, key: Column, n: Column, between: str = "") -> Column:
    """`n` of `words` drawn from `key`."""
    choices = words.split()
    picked = F.transform(F.sequence(F.lit(0), n.cast("int") - 1), lambda i: F.element_at(F.array(*map(F.lit, choices)), _number(key, i, len(choices)) + 1))
    return F.array_join(picked, between)


def _scrambled(text: Column, key: Column) -> Column:
    """`text` with each ASCII letter and digit replaced by one of its kind."""
    def other(c: Column, i: Column) -> Column:
        out = c
        for kind in (_UPPER, _LOWER, _DIGITS):
            out = F.when(F.instr(F.lit(kind), c) > 0, F.substring(F.lit(kind), _number(key, i, len(kind)) + 1, F.lit(1))).otherwise(out)
        return out
    return F.array_join(F.transform(F.split(text, ""), other), "")


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string."""
    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 1, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _mod_97(text: Column) -> Column:
    """Remainder by 97 of the number that `text` gives with 10 to 35 in place of its letters A to Z."""
    def shifted(rest: Column, c: Column) -> Column:
        return F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(text, ""), F.lit(0), shifted)


def _refilled(form: Column, digits: Column) -> Column:
    """`form` with its last digits replaced by `digits`, in order; other characters stay, and digits without a place follow."""
    places = F.length(F.regexp_replace(form, "\\D", ""))
    extra = F.greatest(places - F.length(digits), F.lit(0))

    def char(c: Column, i: Column) -> Column:
        rank = F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), "\\D", "")) - extra
        return F.when(c.rlike("\\d") & (rank > 0), F.substring(digits, rank, F.lit(1))).otherwise(c)
    return F.concat(F.array_join(F.transform(F.split(form, ""), char), ""), F.substring(digits, places + 1, F.length(digits)))


def described(entity: Column) -> Column:
    """Struct of an entity's `kind` and `name`, the form that all its spellings share.

    The kind is null for numbers that only look like a payment card or bank account.
    """
    def whole(kind: str) -> Column:
        return entity.rlike(f"^(?:{PATTERNS[kind]})$")

    digits = F.regexp_replace(entity, "\\D", "")
    script = F.when(entity.rlike("\\p{IsCyrillic}$"), "cyrillic").otherwise("latin")
    word = F.lower(F.regexp_extract(entity, "\\p{L}+$", 0))
    gender = F.when(entity.rlike(f"^(?:{FEMALE})\\.? "), "female").otherwise("male")
    def form(kind: Column, name: Column) -> Column:
        return F.struct(kind.alias("kind"), name.alias("name"))

    account = F.replace(entity, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    # without country code and the zero that calls within a country begin with
    subscriber = F.regexp_replace(F.regexp_replace(F.regexp_replace(entity, "[^\\d+]", ""), f"^\\+(?:{_COUNTRY_CODE})", ""), "^0", "")

    return (F.when(entity.contains("@"), form(F.lit("email"), F.lower(entity)))
            .when(whole("iban"), form(F.when(_mod_97(turned) == 1, "iban"), account))
            .when(whole("address"), form(F.lit("address"), entity))
            .when(whole("card"), form(F.when(_luhn_sum(digits) % 10 == 0, "card"), digits))
            .when(whole("security"), form(F.lit("security"), digits))
            .when(whole("phone"), form(F.lit("phone"), F.right(digits, F.lit(10))))
            .when(entity.rlike("\\d"), form(F.lit("phone"), subscriber))
            .when(entity.contains(" "), form(F.concat_ws(" ", F.lit("given"), script, gender), word))
            .otherwise(form(F.concat_ws(" ", F.lit("surname"), script), word)))


def surrogate(kind: Column, name: Column, secret: str, attempt: Column) -> Column:
    """The surrogate of an entity's shared form; later attempts give others.

    After some attempts they also get longer, and IPv4 addresses become IPv6 ones, so
    that there are always enough. Only payment card and bank account numbers keep their
    length; their formats have room for over 10^10 each.
    """
    key = F.sha2(F.concat_ws("\n", F.lit(secret), kind, name, attempt.cast("string")), 256)
    more = F.substring(key, F.lit(1), F.greatest(attempt - 4, F.lit(0)))
    local, domain = F.substring_index(name, "@", 1), F.substring_index(name, "@", -1)
    body = F.concat(F.substring(name, 1, 1), _scrambled(F.substring(name, F.lit(2), F.length(name) - 2), key))
    # the check digit that makes the Luhn sum a multiple of ten
    card = F.concat(body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    phone = F.concat((_number(key, 100, 8) + 2).cast("string"), _scrambled(F.substring(name, 2, 2), key),
                     (_number(key, 101, 8) + 2).cast("string"),
                     _scrambled(F.substring(name, F.lit(5), F.length(name)), F.concat(key, F.lit("."))))
    digits = F.translate(more, "abcdef", "012345")
    security = F.concat((_number(key, 100, 8) + 1).cast("string"), _scrambled(F.substring(name, 2, 2), key), F.lit("-"),
                        (_number(key, 101, 9) + 1).cast("string"), _scrambled(F.substring(name, 5, 1), key), F.lit("-"),
                        (_number(key, 102, 9) + 1).cast("string"), _scrambled(F.substring(name, 7, 3), F.concat(key, F.lit("."))))
    country, account = F.substring(name, 1, 2), _scrambled(F.substring(name, F.lit(5), F.length(name)), key)
    check = F.lpad((98 - _mod_97(F.concat(account, country, F.lit("00")))).cast("string"), 2, "0")
    octets = [(_number(key, i, 254) + 1).cast("string") for i in range(3)]
    out = (F.when(kind == "email", F.concat(_scrambled(local, key), more, F.lit("@"),
                                            _scrambled(F.regexp_replace(domain, "\\.[^.]*$", ""), F.concat(key, F.lit("@"))), F.lit(".example")))
           .when(kind == "card", card).when(kind == "phone", F.concat(phone, digits))
           .when(kind == "iban", F.concat(country, check, account)).when(kind == "security", F.concat(security, digits))
           .when((kind == "address") & (attempt < 8), F.concat_ws(".", F.lit("10"), *octets))
           .when(kind == "address", F.concat(F.lit("2001:db8:"), F.regexp_replace(F.substring(key, 1, 24), "(.{4})(?=.)", "$1:"))))
    # names of more parts once shorter ones are taken, so that there are always enough
    parts = F.when(attempt > 2, attempt).when(attempt > 0, 2).otherwise(1)
    for (script, gender), names in GIVEN_NAMES.items():
        out = out.when(kind == f"given {script} {gender}", _joined(names, key, parts, "-"))
    for script, syllables in SYLLABLES.items():
        out = out.when(kind == f"surname {script}", F.initcap(_joined(syllables, key, attempt + 3)))
    return out


def distinct_surrogates(entities: DataFrame, secret: str, attempts: int = 30) -> DataFrame:
    """`kind`, `name` and `surrogate` for distinct entities; no two of a kind share one, and none is itself an entity.

    Those that collide are drawn again until none does. If a format has no room
    left after `attempts` draws, an error says so.
    """
    left = checkpointed(entities.select("kind", "name"))
    known = left.select("kind", F.col("name").alias("shared"))
    done = None
    for attempt in range(attempts):
        drawn = left.withColumn("surrogate", surrogate(F.col("kind"), F.col("name"), secret, F.lit(attempt)))
        drawn = drawn.withColumn("shared", F.lower("surrogate"))
        first = F.row_number().over(Window.partitionBy("kind", "shared").orderBy("name"))
        drawn = drawn.withColumn("first", first).join(known.withColumn("taken", F.lit(True)), ["kind", "shared"], "left")
        if done is not None:
            held = done.select("kind", F.lower("surrogate").alias("shared"), F.lit(True).alias("held"))
            drawn = drawn.join(held, ["kind", "shared"], "left")
        else:
            drawn = drawn.withColumn("held", F.lit(None).cast("boolean"))
        fine = (F.col("first") == 1) & F.col("taken").isNull() & F.col("held").isNull()
        drawn = checkpointed(drawn.select("kind", "name", "surrogate", fine.alias("fine")))
        settled = drawn.filter("fine").drop("fine")
        done = settled if done is None else done.unionByName(settled)
        left = drawn.filter("not fine").select("kind", "name")
        if left.isEmpty():
            return done
    raise ValueError(f"no {left.first()['kind']} surrogates left that keep the format")


def _with_mentions(names: Column) -> Column:
    """The expression for all entities and for `names` standing alone; these hold letters only."""
    return F.concat(F.lit(f"{ANY}|(?<![\\p{{L}}\\p{{N}}_])(?:"), F.array_join(names, "|"), F.lit(")(?![\\p{L}\\p{N}_])"))


def _mentions(rows: DataFrame) -> DataFrame:
    """Add to `rows` the `names` in each text and all entities `found` there: structs of `entity` and `alone`.

    `first` has the entities that the patterns find. A given name without its form of
    address is `alone`, and its entity is the name with that form.
    """
    titled = F.array_distinct(F.filter("first", lambda x: x.rlike("^\\P{N}+ \\p{L}+$")))
    surnames = F.array_distinct(F.filter("first", lambda x: x.rlike("^\\p{L}+$")))
    rows = rows.withColumns({"titled": titled, "surnames": surnames})
    rows = rows.withColumn("names", F.array_union("surnames", F.transform("titled", lambda x: F.substring_index(x, " ", -1))))

    def mention(entity: Column) -> Column:
        owner = F.get(F.filter("titled", lambda x: x.endswith(F.concat(F.lit(" "), entity))), F.lit(0))
        alone = entity.rlike("^\\p{L}+$") & ~F.array_contains("surnames", entity)
        return F.struct(F.when(alone, owner).otherwise(entity).alias("entity"), alone.alias("alone"))

    every = F.when(F.size("names") > 0, F.regexp_extract_all("text", _with_mentions(F.col("names")), F.lit(0))).otherwise(F.col("first"))
    return rows.withColumn("found", F.transform(every, mention)).drop("first", "titled", "surnames")


def pseudonymized(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, text with surrogates in place of personal data, and n_replaced.

    A name that follows a form of address is also replaced wherever else the text
    has it as a whole word with the same letters; names without any form of address
    are not found. Text around the entities stays as it is, byte for byte. Null and
    empty texts stay; very long ones are searched whole; repeated rows and rows without
    an id are treated like any other. Other columns are ignored; no rows give no rows.
    Whoever knows `secret` can tell which entity a surrogate stands for by trying.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("first", F.when(F.col("text").rlike(_SIGNS), F.regexp_extract_all("text", F.lit(ANY), 0)))
    hit = F.coalesce(F.size("first") > 0, F.lit(False))
    with_key = _mentions(rows.filter(hit)).withColumn("key", F.sha2("text", 256))
    texts = checkpointed(with_key.groupBy("key").agg(F.first("found").alias("found"), F.count("*").alias("n_texts")))
    places = texts.select("key", F.posexplode("found").alias("at", "found")).select("key", "at", "found.*")
    spellings = checkpointed(places.groupBy("entity").agg(F.count("*").alias("n")).withColumn("as", described(F.col("entity")))
                             .select("entity", "n", "as.*"))
    names = distinct_surrogates(spellings.filter("kind is not null").select("kind", "name").distinct(), secret)
    entity, new = F.col("entity"), F.col("surrogate")
    last = "\\p{L}+$"
    written = (F.when(new.isNull(), entity)
               .when(F.col("kind").isin("card", "phone"), _refilled(entity, new))
               .when((F.col("kind") == "iban") & entity.contains(" "), F.regexp_replace(new, "(.{4})(?=.)", "$1 "))
               .when(F.col("kind").startswith("given"), F.concat(F.regexp_replace(entity, last, ""), new))
               .otherwise(new))
    spelled = checkpointed(spellings.join(names, ["kind", "name"], "left").select("entity", "n", written.alias("new")))
    here = F.when(F.col("alone"), F.substring_index("new", " ", -1)).otherwise(F.col("new"))
    replaced = (join_frequent(places, spelled, ["entity"], "n", "key").groupBy("key")
                .agg(F.sort_array(F.collect_list(F.struct("at", here.alias("new"), (F.col("new") != F.col("entity")).cast("int").alias("changed")))).alias("new")))
    replaced = checkpointed(replaced.join(texts.select("key", "n_texts"), "key"))
    around = F.when(F.size("names") > 0, F.split("text", _with_mentions(F.col("names")), -1)).otherwise(F.split("text", ANY, -1))
    whole = F.array_join(F.transform(around, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("new.new"), i), F.lit("")))), "")
    changed = (join_frequent(with_key.drop("found"), replaced, ["key"], "n_texts", "doc_id")
               .select("doc_id", whole.alias("text"), F.aggregate("new.changed", F.lit(0), add).alias("n_replaced")))
    return rows.filter(~hit).select("doc_id", "text", F.lit(0).alias("n_replaced")).unionByName(changed)

"""Personal data replaced by surrogates.

E-mail addresses, phone numbers, card and identity numbers, IP addresses and
names behind a form of address or a common given name are replaced by values of
the same kind and format.  A surrogate follows from a secret key and the value alone, so one
person or account has the same surrogate in every document.  Names keep their
script, and given names their gender.  No two values share a surrogate, and no
surrogate is a value that occurs in the corpus; both are checked, and what
collides is drawn again.

Everything here is a column expression or a join.  Texts without personal data
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
# Phone numbers without a country: 212-555-0147, 020 7946 0958, 02 9876 5432, 01 23 45 67 89.
NATIONAL = (r"(?:(?:1[ .-])?[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}"
            r"|0[1-9][0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}|0[1-9] [0-9]{4} [0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4})")
_GROUP = "[0-9A-Fa-f]{1,4}"
IP6 = rf"(?:(?:{_GROUP}:){{7}}{_GROUP}|{_GROUP}(?::{_GROUP}){{0,5}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)"
# In this order: e-mail addresses, phone numbers, IP addresses, bank accounts, card numbers, identity numbers, national
# phone numbers.
DIRECT = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}][\p{L}\p{N}._%+-]*@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    r"(?<![\p{N}+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
    r"(?<![0-9])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    r"(?<![0-9])\(0[0-9]{2,4}\) ?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])",
    rf"(?<![0-9.]){IP}(?!\.?[0-9])",
    rf"(?<![\p{{L}}\p{{N}}:.])(?=[0-9A-Fa-f:]{{6}})(?=[A-Fa-f:]*[0-9]){IP6}(?![\p{{L}}\p{{N}}:])",
    r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z]{4})?(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?(?![\p{L}\p{N}])",
    r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    rf"(?=[0-9])(?<![\p{{L}}0-9])(?<![0-9][.,:/-]){NATIONAL}(?![0-9]|[.,:/-][0-9])"))
# Forms of address by gender; the last ones are for anyone.
MALE = "Mr|Sir|Herr|Herrn|Monsieur|Señor|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señora|Señorita|Госпожа"
ANYONE = "Dr|Prof|Doctor|Professor"
# A capitalised word with its hyphens and apostrophes, without a possessive s.
NAME = r"\p{Lu}(?:\p{L}++|(?=['’-]\p{L}{2}))(?:['’-](?![sS](?!\p{L}))\p{L}++)*+"
# Initials and particles, which stay.
_SMALL = r"(?:(?:\p{Lu}\.|van|von|der|den|de|del|la|da|di|du|le|bin) ){0,3}"
_TITLES = rf"(?:(?:{MALE}|{FEMALE}|{ANYONE})\.? )+"
PERSON = rf"(?<!\p{{L}}){_TITLES}{_SMALL}{NAME}(?: {_SMALL}{NAME})?"
_CAPITALISED = rf"(?<!\p{{L}}){NAME}"
_CAPITALISED_RUN = rf"(?=\p{{Lu}})(?<!\p{{L}}){NAME}(?: {_SMALL}{NAME})++"

# Common given names.  Those that mostly are something else before a capitalised word, such as months, are left out.
GIVEN_NAMES = dict.fromkeys((
    "aisha alice alicia amanda amelia amy ana andrea angela anita anja anna anne annette antonia barbara beatrice "
    "birgit brenda camille carla carmen carol caroline catherine charlotte chloe christina christine claire claudia "
    "cynthia deborah denise diana donna dorothy elena elisabeth elizabeth ella emily emma erika eva fatima fiona "
    "françoise gabriele hannah heather heidi helen helga ingrid irina isabel isabella jacqueline jane janet jennifer "
    "jessica joan johanna josephine joyce juana judith julia julie karen katharina katherine kathleen kelly kimberly "
    "laura lauren linda lisa louise lucia lucy margaret maria marie marilyn martha martina mary megan melissa michelle "
    "monica monika nancy natalia natalie nathalie nicole nina olga olivia pamela patricia petra priya rachel rebecca "
    "renate rosa ruth sabine samantha sandra sara sarah sharon shirley silvia sofia sophia sophie stephanie susan "
    "susanne sylvie tatiana teresa theresa ursula valerie vanessa victoria wendy yvonne zoe "
    "анна виктория екатерина елена ирина мария наталья ольга светлана татьяна юлия").split(), "female") | dict.fromkeys((
    "aaron adam ahmed alan albert alejandro alexander ali andreas andrew anthony antonio arthur benjamin bernd bernard "
    "bill bob brandon brian bruce carl carlos charles christian christoph christopher daniel david dennis diego dieter "
    "dmitri donald douglas edward eric ernst ethan eugene fernando francisco francois françois frank franz fred gary "
    "george gerald gerhard giovanni gregory günter hans harold harry heinrich helmut henri henry hugo ian igor ivan jack "
    "jacob jacques jake james jason javier jean jeffrey jeremy jerry jesse jim joe johann john johnny jonathan jorge "
    "jose josé joseph joshua juan jürgen justin karl keith kenneth kevin klaus kyle larry lawrence liam louis luca luis "
    "lukas manfred manuel marco mark markus martin matthew max michael michel miguel mike mohamed mohammed muhammad "
    "nathan nicholas nicolas noah oliver oscar pablo patrick paul pavel pedro peter philip philippe pierre rafael rajesh "
    "ralph raymond richard robert roger roland ronald russell ryan samuel scott sean sergei simon stefan stephen steve "
    "steven stuart terry theodore thomas timothy tom tyler vincent vladimir walter wayne werner william wolfgang "
    "александр алексей андрей владимир дмитрий иван михаил николай павел сергей").split(), "male")

# A listed name before one of these is part of a place's name.
PLACES = ("airport avenue bay beach boulevard bridge building castle cathedral church city college county court "
          "falls garden gardens hall harbour hospital hotel house island islands lake lane museum palace park plaza river "
          "road school square station street theatre tower university valley").split()

# Sixteen syllables per script, one for each hexadecimal digit, and endings of given names and surnames.
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so tu va ke lo mi pa re".split(),
             "cyrillic": "ба де фи го лу ма не ри со ту ва ке ло ми па ре".split()}
ENDINGS = {"latin": {"male": "n", "female": "la", "surname": "ster", "unknown": "ri"},
           "cyrillic": {"male": "н", "female": "ла", "surname": "ченко", "unknown": "ри"}}


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _entity(space: Column, kind: Column, key: Column) -> Column:
    return F.struct(space.alias("space"), kind.alias("kind"), key.alias("key"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def direct_entity(value: Column) -> Column:
    """Kind of a found address or number, and the form in which equal ones agree."""
    kind = (F.when(F.contains(value, F.lit("@")), "email").when(value.rlike(f"^{IP}$"), "ip")
            .when(F.contains(value, F.lit(":")), "ip6").when(value.rlike(rf"^(?:[+(]|{NATIONAL}$)"), "phone").otherwise("number"))
    key = (F.when(kind.isin("email", "ip6"), F.lower(value)).when(kind == "ip", value).otherwise(_digits(value)))
    return _entity(kind, kind, key)


def _is_counter(value: Column) -> Column:
    """Whether 13 to 19 plain digits fail the check sum of card numbers, as time stamps and article numbers mostly do."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda s, n: s + F.when(n > 9, n - 9).otherwise(n))
    return F.when(value.rlike("^[0-9][0-9 -]{11,}[0-9]$") & F.length(_digits(value)).between(13, 19), total % 10 != 0).otherwise(False)


def _gender(name: Column, given_names: Mapping[str, str]) -> Column:
    """Gender of a given name, or null if it is not listed; of a double name, the first part counts."""
    first = F.substring_index(F.lower(name), "-", 1)
    return reduce(lambda g, k: F.when(first.isin([n for n, of in given_names.items() if of == k]), k).otherwise(g),
                  ("male", "female"), F.lit(None).cast("string"))


def _name_entity(kind: Column, name: Column) -> Column:
    return _entity(F.lit("name"), kind, F.lower(name))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is read; else each element would do it again."""
    return F.flatten(F.transform(F.array(value), use))


def _addressed(person: Column, given_names: Mapping[str, str]) -> Column:
    """Names behind a form of address: a given name with its gender, if there are two, and a surname."""
    split = F.split(F.regexp_replace(person, f"^{_TITLES}{_SMALL}", ""), f" {_SMALL}")
    title = F.regexp_extract(person, f"^{_TITLES}", 0)
    gender = F.when(title.rlike(rf"(?:^| )(?:{MALE})(?!\p{{L}})"), "male").when(
        title.rlike(rf"(?:^| )(?:{FEMALE})(?!\p{{L}})"), "female")
    return _once(split, lambda words: F.transform(words, lambda w, i: _name_entity(
        F.when(i < F.size(words) - 1, F.coalesce(gender, _gender(w, given_names), F.lit("unknown"))).otherwise("surname"), w)))


def _listed(run: Column, given_names: Mapping[str, str]) -> Column:
    """Names in a run of capitalised words: listed given names that another word follows, and the word behind them."""
    def named(words: Column) -> Column:
        """The gender of each listed name that a word other than a place follows."""
        return F.transform(words, lambda w, i: F.when(
            (i < F.size(words) - 1) & ~F.lower(F.get(words, i + 1)).isin(PLACES), _gender(w, given_names)))

    def found(words: Column, genders: Column) -> Column:
        kinds = F.transform(genders, lambda g, i: F.coalesce(g, F.when((i > 0) & F.get(genders, i - 1).isNotNull(), "surname")))
        return F.filter(F.zip_with(kinds, words, _name_entity), lambda e: e["kind"].isNotNull())

    return _once(F.split(run, f" {_SMALL}"), lambda words: _once(named(words), lambda genders: found(words, genders)))


def entities(text: str, given_names: Mapping[str, str] = GIVEN_NAMES) -> Column:
    """Distinct entities of a text; null texts have none."""
    value = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<space:string,kind:string,key:string>>")
    direct = F.when(value.rlike("[0-9@]"), F.transform(
        F.filter(_all(value, DIRECT), lambda v: ~_is_counter(v)), direct_entity)).otherwise(none)
    addressed = F.when(value.rlike(f"(?:{MALE}|{FEMALE}|{ANYONE})"),
                       F.flatten(F.transform(_all(value, PERSON), lambda p: _addressed(p, given_names)))).otherwise(none)
    listed = F.flatten(F.transform(_all(value, _CAPITALISED_RUN), lambda r: _listed(r, given_names)))
    return F.array_distinct(F.concat(direct, addressed, listed))


def candidate(secret: str, attempt: int) -> Column:
    """The surrogate drawn for columns ``kind`` and ``key`` at an attempt, as digits for phones and numbers."""
    key, kind = F.col("key"), F.col("kind")
    drawn = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(str(attempt)), F.col("space"), key), 256)
    digits = F.translate(drawn, "abcdef", "012345")
    n = F.length(key)
    country = F.greatest(n - 10, F.lit(0))
    # No North American exchange starts with 0 and no card or identity number with 9, so neither can be anyone's.
    area = F.when((country == 0) & F.startswith(key, F.lit("0")), F.concat(F.lit("0"), F.substring(digits, 2, 2))
                  ).otherwise(F.substring(digits, 1, 3))
    phone = F.concat(F.substr(key, F.lit(1), country), area, F.lit("0"),
                     F.substr(digits, F.lit(5), n - country - 4))
    number = F.concat(F.lit("9"), F.substr(digits, F.lit(2), n - 1))
    octets = [F.conv(F.substring(drawn, i, 2), 16, 10) for i in (3, 5, 7)]
    ip = F.concat_ws(".", F.concat(F.lit("24"), F.substring(digits, 1, 1)), *octets)  # a range that is never routed
    ip6 = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(drawn, i, 4) for i in range(1, 25, 4)])  # for examples only
    domain = F.sha2(F.concat_ws("|", F.lit(secret), F.substring_index(key, "@", -1)), 256)
    email = F.concat(F.translate(F.substring(drawn, 1, 12), "0123456789", "ghijklmnop"), F.lit("@m"),
                     F.substring(domain, 1, 8), F.lit(".example.org"))

    def name(script: str) -> Column:
        table = F.array(*map(F.lit, SYLLABLES[script]))
        parts = [F.element_at(table, F.conv(F.substring(drawn, 1 + i, 1), 16, 10).cast("int") + 1)
                 for i in range(3 + min(attempt, 20))]
        ending = reduce(lambda e, k: F.when(kind == k, ENDINGS[script][k]).otherwise(e), ("male", "female", "unknown"),
                        F.lit(ENDINGS[script]["surname"]))
        return F.initcap(F.concat(*parts, ending))

    return (F.when(kind == "phone", phone).when(kind == "number", number).when(kind == "ip", ip)
            .when(kind == "ip6", ip6).when(kind == "email", email).when(key.rlike(r"^\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))


def assign_surrogates(found: DataFrame, secret: str, attempts: int = 40) -> DataFrame:
    """One surrogate per entity ``(space, key)``, distinct from all others and from all entities.

    Of several entities that draw the same value, the one with the smallest key
    keeps it and the others draw again.  Raises RuntimeError if some are left
    after ``attempts``, which means that a kind has run out of values.
    """
    real = found.select("space", F.col("key").alias("mark"))
    open_entities, done = found, None
    for attempt in range(attempts):
        drawn = open_entities.withColumn("surrogate", candidate(secret, attempt)).withColumn("mark", F.lower("surrogate"))
        free = drawn.join(real, ["space", "mark"], "left_anti")
        if done is not None:
            free = free.join(done.select("space", "mark"), ["space", "mark"], "left_anti")
        won = stored(free.groupBy("space", "mark").agg(F.min(F.struct("key", "surrogate")).alias("w"))
                     .select("space", "mark", "w.*"), "surrogates")
        done = won if done is None else done.unionByName(won)
        open_entities = stored(open_entities.join(won.select("space", "key"), ["space", "key"], "left_anti"), "collided")
        if open_entities.isEmpty():
            return done.select("space", "key", "surrogate")
    raise RuntimeError("no free surrogates left for some entities")


def _rewrite(text: Column, pattern: str, replacement: Callable[[Column], Column]) -> Column:
    """The text with every match of a pattern replaced by an expression of the match."""
    between = F.split(text, pattern, -1)
    return F.array_join(F.zip_with(between, F.transform(_all(text, pattern), replacement),
                                   lambda b, r: F.concat(b, F.coalesce(r, F.lit("")))), "")


def _in_format(value: Column, digits: Column) -> Column:
    """Digits put into the places of a value's own digits; everything else stays."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def step(done: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(done["out"], F.when(is_digit, F.substr(digits, done["at"], F.lit(1))).otherwise(c)).alias("out"),
                        (done["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(value, ""), start, step, lambda done: done["out"])


def replace_personal_data(docs: DataFrame, secret: str, given_names: Mapping[str, str] = GIVEN_NAMES) -> DataFrame:
    """Replace personal data in every whole text of ``docs``.

    Needs ``doc_id`` and ``text``.  Returns the columns of ``docs`` with the new
    ``text``, and ``n_entities``, the number of distinct entities replaced; a
    column of that name is replaced.  Texts without personal data, and null
    texts, stay as they are.  A person is found by a form of address or by one of
    ``given_names`` (in lower case, with "male" or "female") before another
    capitalised word; the names are then replaced wherever they stand in that
    text.  The list goes to every task, so keep it to some thousand names.

    Every row counts as a text of its own, also if ids are null or repeated.
    """
    columns = [c for c in docs.columns if c != "n_entities"]
    # Detection is the costly part, so its result is kept, with a number for each row.
    tagged = stored(docs.select(*columns, entities("text", given_names).alias("_entities"),
                                F.monotonically_increasing_id().alias("_row")), "tagged")
    some = F.size("_entities") > 0
    mentions = stored(tagged.where(some).select("_row", F.explode("_entities").alias("e"))
                      .select("_row", "e.*").groupBy("_row", "space", "key").agg(F.min("kind").alias("kind")), "mentions")
    surrogates = assign_surrogates(mentions.groupBy("space", "key").agg(F.min("kind").alias("kind")), secret)
    maps = (mentions.join(surrogates, ["space", "key"]).groupBy("_row")
            .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "space", "key"), "surrogate"))).alias("_map")))

    def direct(value: Column) -> Column:
        entity = direct_entity(value)
        drawn = F.element_at("_map", F.concat_ws(":", entity["space"], entity["key"]))
        return F.coalesce(F.when(entity["kind"].isin("phone", "number"), _in_format(value, drawn)).otherwise(drawn), value)

    def name(value: Column) -> Column:
        return F.coalesce(F.element_at("_map", F.concat(F.lit("name:"), F.lower(value))), value)

    changed = (tagged.where(some).join(maps, "_row")
               .withColumn("text", _rewrite(F.col("text"), DIRECT, direct))
               .withColumn("text", F.when(F.exists(F.map_keys("_map"), lambda k: F.startswith(k, F.lit("name:"))),
                                          _rewrite(F.col("text"), _CAPITALISED, name)).otherwise(F.col("text"))))
    distinct = F.array_distinct(F.transform("_entities", lambda e: F.struct(e["space"], e["key"])))
    return (changed.select(*columns, F.size(distinct).alias("n_entities"))
            .unionByName(tagged.where(~some).select(*columns, F.lit(0).alias("n_entities"))))

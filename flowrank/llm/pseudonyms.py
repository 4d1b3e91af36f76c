"""Replace personal numbers, dates and addresses by format-preserving pseudonyms.

A value that is found and valid is permuted inside its own format by a keyed Feistel network:
a card number becomes another valid card number, a date another date. The permutation is a
bijection, so equal values stay equal across documents and different ones never merge. All of
it is column expressions over the scan; nothing is shuffled.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.sources.tables import read_table

ROUNDS = 8
#: The session setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.flowrank.pseudonymKey"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

_MONTH = "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sept?(?:ember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"

#: What stands before a secret: a known prefix, or a name with its sign and quote.
_SECRET_NAME = (r"(?i:(?:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key)"
                r"[\"']?)")
SECRET_START = (rf"(?:A[KS]IA|gh[pousr]_|xox[abprs]-|Bearer |{_SECRET_NAME}\s{{0,3}}[:=]\s{{0,3}}[\"']?)")

#: Kinds of values and how they are written, tried in this order.
PATTERNS = {
    "secret": r"(?<![0-9A-Za-z])(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}"
              r"|Bearer [0-9A-Za-z._~+/-]{16,})(?![0-9A-Za-z])"
              rf"|{_SECRET_NAME}(?:\s{{0,3}}[:=]\s{{0,3}}[\"'][^\s\"']{{8,}}|=[^\s\"'&;,()<>]{{8,}}"
              r"|\s{0,3}[:=]\s{0,3}(?=[^\s0-9]*[0-9])[^\s\"'&;,()<>]{8,})",
    # From the start of a run only, and with bounds, so that long runs without a blank cost no more.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,10}+",
    "ip": rf"(?<![0-9A-Za-z.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "date": r"(?<![0-9A-Za-z./-])(?:[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
            r"|[0-9]{1,2}(?:-[0-9]{1,2}-|/[0-9]{1,2}/|\.[0-9]{1,2}\.)[0-9]{4}"
            rf"|{_MONTH}\.? [0-9]{{1,2}},? [0-9]{{4}}|[0-9]{{1,2}}\.? {_MONTH}\.?,? [0-9]{{4}})"
            r"(?![0-9A-SU-Za-z]|T(?![0-9]{2}:?[0-9]{2})|[./-][0-9])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})"
            r"(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}(?:-(?!00)[0-9]{2}-| (?!00)[0-9]{2} )(?!0000)[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
    "phone": r"(?<![0-9A-Za-z+])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
             r"|\+[0-9](?:[ ./-]?\(?[0-9]\)?){7,14}|0[0-9](?:[ .][0-9]{2}){4}"
             r"|\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4})(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![0-9A-Za-z])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: 1800-01-01 to 2199-12-31 are 400 years, thus 146,097 = 189 * 773 days in any calendar cycle.
FIRST_DAY, DAY_SIDES = "1800-01-01", (189, 773)

#: Country codes of phone numbers; none begins another.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

#: Characters of an account number by country, for numbers that other words in capitals follow.
IBAN_LENGTHS = {"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24,
                "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IT": 27, "LT": 20, "LU": 20,
                "LV": 21, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spaced_like(value: Column, new: Column) -> Column:
    """The characters of ``new`` with the blanks and marks of ``value`` in their places."""
    marks = F.filter(F.transform(F.split(value, ""), lambda c, i: F.struct(c.alias("c"), i.alias("i"))),
                     lambda m: ~m["c"].rlike("[0-9A-Za-z]"))
    return F.aggregate(marks, new, lambda text, m: F.concat(F.substr(text, F.lit(1), m["i"]), m["c"],
                                                            F.substr(text, m["i"] + 1)))


def _digest(key: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")), 256)


def permute_pair(key: str, left: Column, right: Column, sides: tuple[int, int]) -> Column:
    """A keyed permutation of the pairs (left, right) with 0 <= left, right < sides."""
    def turn(state: Column, i: Column) -> Column:
        def moved(value: Column, other: Column, side: int) -> Column:
            return F.pmod(value + F.conv(F.substring(_digest(key, i, other), 1, 15), 16, 10).cast("long"), F.lit(side))
        return F.when(i % 2 == 0, F.struct(moved(state["l"], state["r"], sides[0]).alias("l"), state["r"].alias("r"))
                      ).otherwise(F.struct(state["l"].alias("l"), moved(state["r"], state["l"], sides[1]).alias("r")))
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_text(key: str, value: Column) -> Column:
    """A keyed permutation of texts that keeps length and kind of each character.

    Digits stay digits, letters stay letters of their case, other characters stay. Each round
    shifts the characters of one half by amounts drawn from the other half.
    """
    def shifted(half: Column, other: Column, i: Column) -> Column:
        def by_stream(stream: Column) -> Column:
            def shift(c: Column, at: Column) -> Column:
                code = F.ascii(c)
                by = F.conv(F.substr(stream, (at % 15) * 4 + 1, F.lit(4)), 16, 10).cast("int")
                def within(first: str, size: int) -> Column:
                    return F.char(F.pmod(code - ord(first) + by, F.lit(size)) + ord(first))
                return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                        .when(c.between("A", "Z"), within("A", 26)).otherwise(c))
            return F.array_join(F.transform(F.split(half, ""), shift), "")
        return _bound(_digest(key, i, other), by_stream)

    def turn(state: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(shifted(state["l"], state["r"], i).alias("l"), state["r"].alias("r"))
                      ).otherwise(F.struct(state["l"].alias("l"), shifted(state["r"], state["l"], i).alias("r")))
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return F.concat(done["l"], done["r"])


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` followed by it pass the Luhn test."""
    def add(total: Column, c: Column) -> Column:
        return F.struct((total["n"] + 1).alias("n"), (total["sum"] + F.when(
            total["n"] % 2 == 0, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")
        ).otherwise(c.cast("int"))).alias("sum"))
    total = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("n"), F.lit(0).alias("sum")), add)
    return F.pmod(-total["sum"], F.lit(10)).cast("string")


def _card(key: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = _bound(permute_text(key, body), lambda n: F.concat(n, _check_digit(n)))
    return F.when(_check_digit(body) == F.right(digits, F.lit(1)), _spaced_like(value, new)).otherwise(value)


def _iban_rest(bank: Column, country_and_check: Column) -> Column:
    """The remainder by 97 of an account number whose letters count from A = 10."""
    def add(total: Column, c: Column) -> Column:
        return F.when(c <= "9", (total * 10 + F.ascii(c) - 48) % 97).otherwise((total * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(F.concat(bank, country_and_check), ""), F.lit(0), add)


def _iban(key: str, value: Column) -> Column:
    def valid(number: Column) -> Column:
        return _iban_rest(F.substr(number, F.lit(5)), F.left(number, F.lit(4))) == 1

    def moved(number: Column) -> Column:
        country = F.left(number, F.lit(2))
        return _bound(permute_text(key, F.substr(number, F.lit(5))), lambda new: F.concat(country, F.lpad(
            (98 - _iban_rest(new, F.concat(country, F.lit("00")))).cast("string"), 2, "0"), new))
    lengths = F.create_map(*[F.lit(x) for pair in IBAN_LENGTHS.items() for x in pair])
    whole = F.replace(value, F.lit(" "), F.lit(""))
    length = F.coalesce(F.try_element_at(lengths, F.left(value, F.lit(2))), F.length(whole))
    short, rest = F.left(whole, length), F.substr(whole, length + 1)
    return (F.when(valid(whole), _spaced_like(value, moved(whole)))
            .when(valid(short), _spaced_like(value, F.concat(moved(short), rest))).otherwise(value))


def _ssn(key: str, value: Column) -> Column:
    """A social security number as another one; areas 000, 666 and from 900 are never issued."""
    digits = F.regexp_replace(value, "[ -]", "").cast("long")
    area, group, serial = F.floor(digits / 1_000_000), F.floor(digits / 10_000) % 100, digits % 10_000
    pair = permute_pair(key, area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, (898, 99 * 9999))
    return _spaced_like(value, _bound(pair, lambda p: F.concat(
        F.lpad((p["l"] + F.when(p["l"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
        F.lpad((F.floor(p["r"] / 9999) + 1).cast("string"), 2, "0"),
        F.lpad((p["r"] % 9999 + 1).cast("string"), 4, "0"))))


def _phone(key: str, value: Column) -> Column:
    """A phone number with its country code or leading zero kept, the same in all spellings."""
    digits = F.regexp_replace(value, "[^0-9+]", "")
    bare = F.regexp_replace(digits, r"^1(?=[0-9]{10}$)", "")
    kept = F.when(digits.startswith("+"), F.regexp_extract(digits, COUNTRY_CODE, 0)).when(
        bare != digits, "1").when(digits.startswith("0"), "0").otherwise("")
    new = F.concat(F.replace(kept, F.lit("+"), F.lit("")), permute_text(key, F.substr(digits, F.length(kept) + 1)))
    return _spaced_like(value, new)


def _ip(key: str, value: Column) -> Column:
    octet = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    new = permute_pair(key, octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (1 << 16, 1 << 16))
    parts = [F.shiftright(new["l"], 8), new["l"] % 256, F.shiftright(new["r"], 8), new["r"] % 256]
    return F.concat_ws(".", *[p.cast("string") for p in parts])


def _date(key: str, value: Column) -> Column:
    """A date as another one in the same spelling.

    Days up to the 12th and later ones are permuted among themselves: a day that told which of
    two numbers is the month still does, so different dates never get the same spelling.
    """
    first, n = F.to_date(F.lit(FIRST_DAY)), F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    name = F.regexp_extract(value, "[A-Za-z]+", 0)
    named, year_first = name != "", F.length(n[0]) == 4
    day_first = value.contains(".") | (n[0].cast("int") > 12)
    month = F.floor((F.position(F.lower(F.left(name, F.lit(3))), F.lit("janfebmaraprmayjunjulaugsepoctnovdec")) + 2) / 3)
    written = (F.when(named, F.concat_ws("-", F.get(n, F.lit(1)), month.cast("string"), n[0]))
               .when(year_first, F.concat_ws("-", n))
               .when(day_first, F.concat_ws("-", F.get(n, F.lit(2)), n[1], n[0]))
               .otherwise(F.concat_ws("-", F.get(n, F.lit(2)), n[0], n[1])))
    day = F.datediff(F.try_to_timestamp(written, F.lit("y-M-d")).cast("date"), first)

    def late(at: Column) -> Column:
        return F.dayofmonth(F.date_add(first, at)) > 12

    def turn(state: Column, i: Column) -> Column:
        new = _bound(permute_pair(key, F.floor(state["at"] / DAY_SIDES[1]), state["at"] % DAY_SIDES[1], DAY_SIDES),
                     lambda p: (p["l"] * DAY_SIDES[1] + p["r"]).cast("int"))
        done = (i > 1) & (late(state["at"]) == state["late"])
        return F.struct(F.when(done, state["at"]).otherwise(new).alias("at"), state["late"].alias("late"))

    def spelt(new: Column) -> Column:
        wide = (F.length(n[0]) > 1) & (F.length(n[1]) > 1)
        d, m = [F.when(wide, F.date_format(new, 2 * c)).otherwise(F.date_format(new, c)) for c in "dM"]
        y, mark = F.date_format(new, "yyyy"), F.regexp_extract(value, "[^0-9]", 0)
        word = F.when(F.length(name) > 3, F.date_format(new, "MMMM")).otherwise(F.date_format(new, "MMM"))
        numbers = F.regexp_replace(F.regexp_replace(value, F.lit("[0-9]{4}"), y),
                                   F.lit("(?<![0-9])[0-9]{1,2}(?![0-9])"), F.date_format(new, "d"))
        return (F.when(named, F.regexp_replace(numbers, F.lit("[A-Za-z]+"), word))
                .when(year_first, F.concat(y, mark, m, mark, d))
                .when(day_first, F.concat(d, mark, m, mark, y)).otherwise(F.concat(m, mark, d, mark, y)))
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.struct(day.alias("at"), late(day).alias("late")), turn)["at"]
    return F.when(day.between(0, DAY_SIDES[0] * DAY_SIDES[1] - 1), _bound(F.date_add(first, moved), spelt)).otherwise(value)


def _secret(key: str, value: Column) -> Column:
    start = F.regexp_extract(value, "^" + SECRET_START, 0)
    return F.concat(start, permute_text(key, F.substr(value, F.length(start) + 1)))


def _email(key: str, value: Column) -> Column:
    return F.concat(permute_text(key, F.regexp_extract(value, "^[^@]+", 0)), F.regexp_extract(value, "@.*$", 0))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value; a value that fails its kind's validation stays."""
    kinds = {"secret": _secret, "email": _email, "ip": _ip, "date": _date, "card": _card, "ssn": _ssn, "phone": _phone}
    new = _iban(key, value)
    for kind, change in reversed(kinds.items()):
        new = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), change(key, value)).otherwise(new)
    return new


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with private values of ``text`` replaced, and the number of found values added.

    Emails keep their domain, phone numbers their country code, cards a valid check digit, account
    numbers their country, secrets the name before them, and all their blanks and marks. Numbers whose
    check digits are wrong, and dates that don't exist, stay. A null text stays null; a text without
    private values stays as it is. Repeated rows stay repeated. The number is called ``n_private``,
    with as many underscores after it as it takes to leave all columns of ``docs`` in place.
    """
    number = "n_private"
    while number in docs.columns:
        number += "_"
    values = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    gaps = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(gaps, F.transform(values, lambda v: pseudonym(key, v)),
                                     lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    private = F.col("text").rlike(ANY)
    return (docs.withColumn(number, F.when(private, F.size(values)).otherwise(0))
            .withColumn("text", F.when(F.col(number) > 0, joined).otherwise(F.col("text"))))


def pseudonymised_documents(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """All documents with private values replaced.

    Whoever knows the key can undo the pseudonyms. It is ``key``, or the session's setting
    ``KEY_SETTING``. Without either, each call draws one of its own, which nobody learns: values are
    then linked across the documents of one result, but not with those of another.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return with_pseudonyms(read_table(spark, tables, "documents", ["doc_id", "text"]), key)

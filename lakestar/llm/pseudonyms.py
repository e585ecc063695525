"""Format-preserving pseudonyms for personal data, by a keyed Feistel network.

Card numbers, IBANs, IP addresses, dates, phone and social-security numbers and the names in
mail addresses are found, validated, and replaced by values of the same format. The mapping is a
permutation chosen by the key: equal values get equal pseudonyms in every document, different
values different ones, and who holds the key can map them back. Checksums stay valid.

Everything is native SQL over arrays; Python only writes the expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
# Session setting that holds the key. Data meant to stay private needs a key of its own.
KEY_SETTING = "spark.lakestar.pseudonymKey"

_IP = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([/.])[0-9]{1,2}\1[0-9]{4})"
_IBAN = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
_SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
_PHONE = r"(?:(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|\+[0-9](?:[\x20.-]?[0-9]){7,13})"
_CARD = r"[0-9](?:[\x20-]?[0-9]){12,18}"
_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# What may be personal; the order decides where several kinds start at one place.
PATTERN = (
    f"{_MAIL}|(?<![A-Za-z0-9]|[0-9][.,-])(?:{_IBAN}|{_IP}|{_DATE}|{_SSN}|{_CARD}|{_PHONE})(?![A-Za-z0-9]|[.,-][0-9])"
    f"|(?<![A-Za-z0-9(+])\\([0-9]{{3}}\\)\\x20?[0-9]{{3}}-[0-9]{{4}}(?![0-9])|(?<![A-Za-z0-9])\\+[0-9](?:[\\x20.()-]{{0,2}}[0-9]){{7,13}}(?![0-9])"
)
# Dates are numbered from here with five digits, which reaches to 2173.
_EPOCH = "date'1900-01-01'"


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _symbols(text: str) -> str:
    """Characters as (value, radix, first code, character); only ASCII letters and digits can change."""
    ranges = ((48, 10), (65, 26), (97, 26))
    cases = " ".join(
        f"when ascii(c) between {o} and {o + m - 1} then named_struct('v', ascii(c) - {o}, 'm', {m}, 'o', {o}, 'c', c)"
        for o, m in ranges
    )
    return f"transform(split({text}, ''), c -> case {cases} else named_struct('v', 0, 'm', 1, 'o', 0, 'c', c) end)"


def _text(symbols: str) -> str:
    return f"array_join(transform({symbols}, x -> if(x.m = 1, x.c, char(x.o + x.v))), '')"


def _permute(symbols: str, key: str, kind: str, back: bool) -> str:
    """Feistel rounds over an array of symbols: each half is shifted by a keyed hash of the other."""
    of = lambda half: f"sha2(concat_ws(',', {_q(key)}, '{kind}', r, array_join(transform({half}, y -> concat(y.v, '/', y.m)), ',')), 256)"
    # The hash is taken once for a half, not for each of its symbols.
    shift = lambda moved, fixed, sign: (
        f"element_at(transform(array({of(fixed)}), h -> transform({moved}, (x, i) -> named_struct('v', cast(pmod(x.v {sign} "
        f"cast(conv(substr(h, 4 * (i % 16) + 1, 4), 16, 10) as int), x.m) as int), 'm', x.m, 'o', x.o, 'c', x.c))), 1)"
    )
    half = f"cast(size({symbols}) div 2 as int)"
    start = f"named_struct('a', slice({symbols}, 1, {half}), 'b', slice({symbols}, {half} + 1, size({symbols})))"
    if back:
        step, order = f"named_struct('a', {shift('s.b', 's.a', '-')}, 'b', s.a)", f"sequence({ROUNDS}, 1)"
    else:
        step, order = f"named_struct('a', s.b, 'b', {shift('s.a', 's.b', '+')})", f"sequence(1, {ROUNDS})"
    return f"aggregate({order}, {start}, (s, r) -> {step}, s -> concat(s.a, s.b))"


def _digits(m: str) -> str:
    return f"regexp_replace({m}, '[^0-9]', '')"


def _refill(m: str, digits: str) -> str:
    """``m`` with its digits replaced, one after the other, by ``digits``."""
    return (
        f"aggregate(split({m}, ''), named_struct('i', 0, 'out', '', 'd', {digits}), (s, c) -> if(c between '0' and '9', "
        f"named_struct('i', s.i + 1, 'out', concat(s.out, substr(s.d, s.i + 1, 1)), 'd', s.d), "
        f"named_struct('i', s.i, 'out', concat(s.out, c), 'd', s.d)), s -> s.out)"
    )


def _luhn(digits: str) -> str:
    """Sum of Luhn's rule modulo 10; 0 for a valid number."""
    double = "2 * cast(d as int) - if(d > '4', 9, 0)"
    return f"aggregate(transform(split(reverse({digits}), ''), (d, i) -> if(i % 2 = 1, {double}, cast(d as int))), 0, (s, x) -> s + x) % 10"


def _mod97(text: str) -> str:
    number = "if(c between '0' and '9', cast(c as int), ascii(c) - 55)"
    return f"aggregate(split({text}, ''), 0, (s, c) -> (s * if(c between '0' and '9', 10, 100) + {number}) % 97)"


def _card(m: str, key: str, back: bool) -> str:
    """``m`` with the card number in it replaced: its longest run of whole digit groups that is valid.

    Dates and codes next to a card number can so be part of the match. If a new number makes
    another run the first valid one, it is replaced again, so that the way back finds the same run.
    """
    part = lambda text, run: f"substr({text}, {run}.a, {run}.z - {run}.a + 1)"
    at = lambda edge: f"filter(sequence(1, length({m})), p -> substr({m}, p, 1) != ' ' and substr({m}, p, 1) != '-' and {edge})"
    starts, ends = at(f"(p = 1 or substr({m}, p - 1, 1) in (' ', '-'))"), at(f"substr({m}, p + 1, 1) in ('', ' ', '-')")
    run = f"named_struct('n', length({_digits(f'substr({m}, a, z - a + 1)')}), 'a', a, 'z', z)"
    runs = f"sort_array(filter(flatten(transform({starts}, a -> transform(filter({ends}, z -> z > a), z -> {run}))), g -> g.n > 12), false)"
    first = lambda text: f"get(filter(w.runs, g -> {_luhn(_digits(part(text, 'g')))} = 0), 0)"
    body = _text(_permute(_symbols("substr(v, 1, length(v) - 1)"), key, "card", back))
    number = f"element_at(transform(array({body}), b -> concat(b, cast((10 - {_luhn("concat(b, '0')")}) % 10 as string))), 1)"
    new = f"element_at(transform(array({_digits(part('w.t', 'w.run'))}), v -> {_refill(part('w.t', 'w.run'), number)}), 1)"
    moved = f"concat(substr(w.t, 1, w.run.a - 1), {new}, substr(w.t, w.run.z + 1))"
    state = lambda text, run, more: f"named_struct('t', {text}, 'runs', w.runs, 'run', {run}, 'more', {more})"
    begin = f"element_at(transform(array(named_struct('runs', {runs})), w -> element_at(transform(array({first(m)}), f -> {state(m, 'f', 'f is not null')}), 1)), 1)"
    step = f"if(w.more, element_at(transform(array({moved}), t -> {state('t', 'w.run', f'not ({first("t")} <=> w.run)')}), 1), w)"
    return f"aggregate(sequence(1, 200), {begin}, (w, turn) -> {step}, w -> w.t)"


def _date(m: str, key: str, back: bool) -> str:
    """A date in its own way of writing; slashes are read month first unless that is no date."""
    out = "null"
    # The last entry is tried first.
    for shape, form in (("/", "d/M/yyyy"), ("/", "dd/MM/yyyy"), ("/", "M/d/yyyy"), ("/", "MM/dd/yyyy"), (".", "d.M.yyyy"), (".", "dd.MM.yyyy"), ("-", "yyyy-MM-dd")):
        long = "= 10" if "dd" in form else "< 10"
        day = f"datediff(try_to_date({m}, '{form}'), {_EPOCH})"
        moved = _text(_permute(_symbols(f"lpad({day}, 5, '0')"), key, "date", back))
        out = (
            f"if(instr({m}, '{shape}') > 0 and length({m}) {long} and {day} between 0 and 99999, "
            f"date_format(date_add({_EPOCH}, cast({moved} as int)), '{form}'), {out})"
        )
    return out


def _pseudonym(m: str, key: str, back: bool) -> str:
    """SQL for the replacement of match ``m``, which is ``m`` itself if it does not validate."""
    same = lambda pattern: f"{m} rlike {_q('^(?:' + pattern + ')$')}"
    move = lambda text, kind: _text(_permute(_symbols(text), key, kind, back))
    d = _digits(m)
    octets = f"transform(split({m}, '[.]'), c -> named_struct('v', cast(c as int), 'm', 256, 'o', 0, 'c', ''))"
    ip = f"array_join(transform({_permute(octets, key, 'ip', back)}, x -> cast(x.v as string)), '.')"
    plain = f"replace({m}, ' ', '')"
    account = move(f"substr({plain}, 5)", "iban")
    checked = f"concat(substr({m}, 1, 2), lpad(cast(98 - {_mod97(f"concat(b, substr({m}, 1, 2), '00')")} as string), 2, '0'), b)"
    spaced = f"if(instr({m}, ' ') > 0, trim(regexp_replace({checked}, '(.{{4}})', '$1 ')), {checked})"
    iban = f"element_at(transform(array({account}), b -> {spaced}), 1)"
    keep = f"greatest(length({d}) - 10, 0)"
    phone = f"concat(substr({d}, 1, {keep}), {move(f'substr({d}, {keep} + 1)', 'phone')})"
    return f"""case
      when instr({m}, '@') > 0 then concat({move(f"substring_index({m}, '@', 1)", 'mail')}, '@', substring_index({m}, '@', -1))
      when {same(_IP)} then if(forall(split({m}, '[.]'), c -> cast(c as int) < 256), {ip}, {m})
      when {same(_DATE)} then coalesce({_date(m, key, back)}, {m})
      when {same(_IBAN)} then if({_mod97(f"concat(substr({plain}, 5), substr({plain}, 1, 4))")} = 1, {iban}, {m})
      when {same(_SSN)} then {_refill(m, move(d, 'ssn'))}
      when length({d}) > 12 and not startswith({m}, '+') then {_card(m, key, back)}
      else {_refill(m, phone)} end"""


def pseudonymise(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """Documents with personal values in ``text`` replaced, and ``n_replaced``, how many were.

    ``back`` maps pseudonyms made with the same ``key`` to the original values (dates written
    with slashes only if month first). Numbers that fail their checksum or range are no
    personal data and stay. Null texts stay null with 0 replaced; rows and other columns
    stay as they are, except a column named ``n_replaced``.
    """
    p = _q(PATTERN)
    found = docs.drop("n_replaced").withColumn("_found", F.expr(f"if(text rlike {p}, regexp_extract_all(text, {p}, 0), array())"))
    moved = found.withColumn("_moved", F.expr(f"transform(_found, m -> {_pseudonym('m', key, back)})"))
    # The text between matches and the new values take turns.
    joined = f"array_join(flatten(zip_with(split(text, {p}, -1), _moved, (a, b) -> array(a, coalesce(b, '')))), '')"
    changed = "size(filter(zip_with(_found, _moved, (a, b) -> a != b), x -> x))"
    out = moved.withColumn("n_replaced", F.expr(f"if(text is null, 0, {changed})"))
    return out.withColumn("text", F.expr(f"if(size(_found) > 0, {joined}, text)")).drop("_found", "_moved")


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal values replaced by pseudonyms."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pseudonymise(docs, spark.conf.get(KEY_SETTING, "lakestar")).select("doc_id", "text", "n_replaced")

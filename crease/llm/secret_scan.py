"""Find credentials in texts, with DataFrame functions only.

Three patterns name what credentials usually look like. Beyond them, any long
string of letters and digits is a candidate that has to look random: its
symbols uniform over the alphabet of its encoding, neighbours uncorrelated, and
changes between digits, lower and upper case more frequent than ordinary names
have. Over a text's candidates the false discovery rate is controlled, longer
ones weighing more as their tests say more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In order of precedence for spans that start together: pattern, and the group that must have a least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Stands for each character of a secret in masked texts; Unicode keeps it out of real ones.
MARK = "\uffff"
CANDIDATE = rf"[A-Za-z0-9+/_{MARK}-]{{20,}}"
# A masked assignment may have cut off the end of another match; then its rest is masked from this length on.
CUT_OFF = {"access": rf"|AKIA[A-Z0-9]{{8,}}(?={MARK})", "hex": rf"|[0-9a-f]{{23}}(?={MARK})"}
# Encodings by the alphabet they draw from, narrowest first.
ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
]
FALSE_DISCOVERIES = 0.01
MOST_DEVIATION = 4.0
# Ordinary names change between digits, lower and upper case so often; in an encoding of one
# case, only one of these three kinds of change is left.
ORDINARY_CHANGES = 0.15
ORDINARY_CHANGES_ONE_CASE = ORDINARY_CHANGES / 3


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _parts(text: Column, pattern: str) -> Column:
    """The text cut at the pattern's matches: an array of (gap, match), the last one without a match."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def _sums_before(values: Column) -> Column:
    """For each value the sum of those before it.

    Arrays can only grow by copying, so sums are first made in blocks of about the square root of the array's size.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)))

    def in_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), width)
        return _once(F.transform(starts, lambda at: scan(F.slice(values, at, width))), joined)

    def joined(blocks: Column) -> Column:
        totals = F.slice(scan(F.transform(blocks, lambda block: F.element_at(block, -1))), 1, F.size(blocks))
        moved = F.zip_with(blocks, totals, lambda block, total: F.transform(F.slice(block, 1, F.size(block) - 1), lambda s: s + total))
        return F.flatten(moved)

    return _once(values, in_blocks)


def _placed(parts: Column) -> Column:
    """The parts with ``start`` and ``stop`` of their matches, by code points."""
    size = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def place(part: Column, before: Column) -> Column:
        start = before + F.length(part["gap"])
        return F.struct(part.alias("part"), start.alias("start"), (start + F.length(part["match"])).alias("stop"))

    return _once(parts, lambda parts: F.zip_with(parts, _sums_before(F.transform(parts, size)), place))


def _long_enough(match: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    return F.length(F.regexp_extract(match, pattern, group)) >= least


def _joined(parts: Column, hit: Callable[[Column], Column]) -> Column:
    """The text of the parts with every character of the matches that are hit masked."""
    one = lambda part: F.when(hit(part), F.repeat(F.lit(MARK), F.length(part["match"]))).otherwise(F.coalesce(part["match"], F.lit("")))
    return F.array_join(F.transform(parts, lambda part: F.concat(part["gap"], one(part))), "")


def _masked(text: Column) -> Column:
    """The text with all matches of the patterns masked."""

    def mask(text: Column, kind: str) -> Column:
        pattern = PATTERNS[kind][0] + CUT_OFF.get(kind, "")
        hit = lambda part: part["match"].isNotNull() if kind in CUT_OFF else _long_enough(part["match"], kind)
        return _once(text, lambda text: F.when(text.rlike(pattern), _joined(_parts(text, pattern), hit)).otherwise(text))

    for kind in PATTERNS:
        text = mask(text, kind)
    return text


def _evidence(string: Column) -> Column:
    """How unlikely an ordinary string has so many changes of character class; 1 if it isn't random in its encoding."""
    return _once(F.translate(string, "-_", "+/"), _plain_evidence)


def _plain_evidence(plain: Column) -> Column:
    n = F.length(plain).cast("double")
    alphabet = F.coalesce(*[F.when(plain.rlike(f"^[{letters}]+$"), F.lit(letters)) for letters in ALPHABETS])

    def tests(alphabet: Column) -> Column:
        size = F.length(alphabet).cast("double")
        counts = F.transform(F.split(alphabet, ""), lambda c: F.when(c == "", 0.0).otherwise(n - F.length(F.replace(plain, c, F.lit("")))))
        chi_squared = _sum(F.transform(counts, lambda count: count * count)) * size / n - n
        uniformity = (chi_squared - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        # Each symbol's place in the alphabet, and that of the one after it.
        places = F.transform(F.slice(F.split(plain, ""), 1, F.length(plain)), lambda c: F.instr(alphabet, c) - (size + 1) / 2)
        products = _once(places, lambda p: F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: a * b))
        correlation = _sum(products) / F.sqrt(n - 1) / ((size * size - 1) / 12)
        return (uniformity < MOST_DEVIATION) & (F.abs(correlation) < MOST_DEVIATION)

    # Characters without a replacement, here + and /, are dropped: paths have many.
    kinds = F.translate(plain, ALPHABETS[-1][2:] + "+/", "0" * 10 + "A" * 26 + "a" * 26)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1*", "$1")).cast("double") - 1
    rate = F.when(plain.rlike("[a-z]") & plain.rlike("[A-Z]"), ORDINARY_CHANGES).otherwise(ORDINARY_CHANGES_ONE_CASE)
    expected = rate * (n - 1)
    z = (runs - expected) / F.sqrt(expected * (1 - rate))
    # The upper tail of the normal distribution, by its logistic approximation.
    tail = 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))
    mixed = plain.rlike("[0-9]") & plain.rlike("[A-Za-z]")
    return F.when(mixed & _once(alphabet, tests), tail).otherwise(1.0)


def _judged(masked: Column) -> Column:
    """The candidates in a masked text as an array of (gap, match, random).

    Those count as random that pass the tests and the control of false
    discoveries (Benjamini-Hochberg, weighted by length). Strings that touch a masked secret aren't tested.
    """

    def test(part: Column) -> Column:
        p = F.when(part["match"].isNotNull() & ~part["match"].contains(MARK), _evidence(part["match"]))
        return F.struct(part["gap"].alias("gap"), part["match"].alias("match"), p.alias("p"))

    def weighted(part: Column, mean: Column) -> Column:
        return part["p"] * mean / F.length(part["match"])

    def limits(known: Column) -> Column:
        """The candidates' mean length, and the greatest weighted value that counts as a discovery."""
        sizes = F.struct(
            (_sum(F.transform(known, lambda c: F.length(c["match"]).cast("double"))) / F.size(known)).alias("mean"),
            (FALSE_DISCOVERIES / F.size(known)).alias("share"),
        )

        def most(sizes: Column) -> Column:
            ranked = F.array_sort(F.transform(known, lambda c: weighted(c, sizes["mean"])))
            passing = F.transform(ranked, lambda p, i: F.when(p <= (i + 1) * sizes["share"], p))
            return F.struct(sizes["mean"].alias("mean"), F.array_max(passing).alias("most"))

        return F.when(F.size(known) > 0, _once(sizes, most))

    def control(tested: Column) -> Column:
        def judge(limits: Column) -> Column:
            random = lambda c: F.coalesce(weighted(c, limits["mean"]) <= limits["most"], F.lit(False))
            return F.transform(tested, lambda c: F.struct(c["gap"].alias("gap"), c["match"].alias("match"), random(c).alias("random")))

        return _once(_once(F.filter(tested, lambda c: c["p"].isNotNull()), limits), judge)

    return F.when(masked.rlike(CANDIDATE), _once(F.transform(_parts(masked, CANDIDATE), test), control))


def secret_spans(text: Column | str) -> Column:
    """The secrets of a text: an array of (start, rank, stop, kind), sorted.

    ``start`` and ``stop`` count code points, ``stop`` excluded; ``kind`` is
    assign, access, hex or random and ``rank`` its place in that list. Matches
    of different kinds may overlap; random strings inside other matches are left
    out. Null and empty texts have none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")

    def spans(parts: Column, rank: int, kind: str, hit: Callable[[Column], Column]) -> Column:
        found = F.filter(_placed(parts), lambda m: F.coalesce(hit(m["part"]), F.lit(False)))
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind")))

    found = []
    for rank, (kind, (pattern, _, _)) in enumerate(PATTERNS.items()):
        named = spans(_parts(text, pattern), rank, kind, lambda part, kind=kind: _long_enough(part["match"], kind))
        found.append(F.when(text.rlike(pattern), named).otherwise(none))
    judged = _once(_masked(text), _judged)
    others = _once(judged, lambda parts: F.when(parts.isNotNull(), spans(parts, len(PATTERNS), "random", lambda part: part["random"])))
    return F.array_sort(F.concat(*found, F.coalesce(others, none)))


def redact(docs: DataFrame, text: str, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret, touching ones as one, replaced by ``mask``; other texts stay as they are."""

    def hidden(masked: Column) -> Column:
        whole = _once(_judged(masked), lambda parts: F.coalesce(_joined(parts, lambda part: part["random"]), masked))
        return F.regexp_replace(whole, F.lit(f"{MARK}+"), F.lit(mask.replace("\\", "\\\\").replace("$", "\\$")))

    return docs.withColumn(text, _once(_masked(F.col(f"`{text}`")), hidden))

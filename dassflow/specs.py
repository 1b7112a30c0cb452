"""Declarative questionnaire specifications.

A specification says which answer columns make up each scale, how the items
are scored, how scores map to bands and how background codes map to labels.
Operators read only these objects, never fixed column names, so the same code
scores the published key (loaded from the ``scale_items``, ``score_bands`` and
``codebooks`` tables) and the original analysis's arithmetic (``as_coded``).

Specification tables are tiny dimension tables. They are read to the driver
once, behind a row limit, and compiled into column expressions; no respondent
row ever travels to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

# A specification table larger than this is refused rather than collected.
SPEC_ROW_LIMIT = 10_000


@dataclass(frozen=True)
class Item:
    column: str
    reversed: bool
    min_value: int
    max_value: int


@dataclass(frozen=True)
class Scale:
    """One scale of an instrument: its items and how they combine."""

    name: str
    instrument: str
    items: tuple[Item, ...]
    aggregate: str  # "sum" or "mean"
    rebase: bool  # score an item as answer - min_value
    output: str  # name of the score column

    def sum_range(self) -> tuple[int, int]:
        """Least and greatest possible sum of range-checked item scores."""
        lo = sum(0 if self.rebase else it.min_value for it in self.items)
        hi = sum(it.max_value - it.min_value if self.rebase else it.max_value for it in self.items)
        return lo, hi


@dataclass(frozen=True)
class Band:
    label: str
    position: int
    lo: int
    hi: int | None  # None: no upper end


@dataclass(frozen=True)
class BandScheme:
    """Half-open ranges ``lo <= value < hi``; gaps between ranges are allowed.

    ``fallback`` names the band that takes every value outside all ranges,
    NULL included; without one such values get NULL.
    """

    scale: str
    bands: tuple[Band, ...]
    fallback: Band | None = None

    def band_for(self, value: float) -> Band | None:
        """The band holding ``value``, else the fallback (which may be None)."""
        for b in self.bands:
            if value >= b.lo and (b.hi is None or value < b.hi):
                return b
        return self.fallback

    def labels_in_order(self) -> list[Band]:
        out = {b.label: b for b in self.bands}
        if self.fallback is not None:
            out.setdefault(self.fallback.label, self.fallback)
        return sorted(out.values(), key=lambda b: b.position)


@dataclass(frozen=True)
class Codebook:
    """Ordered ``(code, label, position)`` entries of one coded column."""

    name: str
    entries: tuple[tuple[int, str, int], ...]
    allow_repeated_codes: bool = False

    def has_repeated_codes(self) -> bool:
        codes = [c for c, _, _ in self.entries]
        return len(codes) != len(set(codes))

    def label_positions(self) -> dict[str, int]:
        out: dict[str, int] = {}
        for _, label, pos in self.entries:
            out.setdefault(label, pos)
        return out


@dataclass(frozen=True)
class InstrumentRule:
    aggregate: str
    rebase: bool
    suffix: str


# How each instrument of ``scale_items`` combines its items: DASS scales sum
# items scored from 0, TIPI traits average the raw 1-7 answers.
INSTRUMENT_RULES = {
    "DASS": InstrumentRule(aggregate="sum", rebase=True, suffix="_score"),
    "TIPI": InstrumentRule(aggregate="mean", rebase=False, suffix=""),
}

# Output order of the scored table's trait and score columns.
TRAIT_ORDER = (
    "Extraversion",
    "Agreeableness",
    "Conscientiousness",
    "Emotional_Stability",
    "Openness_to_Experiences",
)
SCALE_ORDER = ("depression", "anxiety", "stress")

# Background columns of a response, in stored order.
BACKGROUND_COLUMNS = (
    "country", "source", "introelapse", "testelapse", "surveyelapse",
    "education", "urban", "gender", "engnat", "age", "screensize",
    "uniquenetworklocation", "hand", "religion", "orientation", "race",
    "voted", "married", "familysize", "major",
)

# Coded background columns replaced by labels, in report order.
CODED_COLUMNS = ("education", "gender", "engnat", "orientation", "religion", "race", "married")


@dataclass(frozen=True)
class ScoringSpec:
    scales: tuple[Scale, ...]
    bands: tuple[BandScheme, ...]
    range_check: bool = True
    age_scale: str = "age"

    def scale(self, name: str) -> Scale:
        for s in self.scales:
            if s.name == name:
                return s
        raise KeyError(name)

    def band_scheme(self, scale: str) -> BandScheme:
        for b in self.bands:
            if b.scale == scale:
                return b
        raise KeyError(scale)

    def dass_scales(self) -> list[Scale]:
        return [s for s in self.scales if s.aggregate == "sum"]

    def traits(self) -> list[Scale]:
        return [s for s in self.scales if s.aggregate == "mean"]

    def score_columns(self) -> list[str]:
        return [s.output for s in self.dass_scales()]

    def trait_columns(self) -> list[str]:
        return [s.output for s in self.traits()]

    def all_items(self) -> list[Item]:
        seen: dict[str, Item] = {}
        for s in self.scales:
            for it in s.items:
                seen.setdefault(it.column, it)
        return list(seen.values())


@dataclass(frozen=True)
class DecodeSpec:
    codebooks: tuple[Codebook, ...] = field(default_factory=tuple)

    def codebook(self, name: str) -> Codebook:
        for c in self.codebooks:
            if c.name == name:
                return c
        raise KeyError(name)


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(SPEC_ROW_LIMIT + 1).collect()
    if len(rows) > SPEC_ROW_LIMIT:
        raise ValueError(f"{what} holds more than {SPEC_ROW_LIMIT} rows; not a specification table")
    return rows


def _order_key(name: str, preferred: tuple[str, ...]) -> tuple[int, str]:
    return (preferred.index(name), "") if name in preferred else (len(preferred), name)


def scales_from_rows(rows) -> tuple[Scale, ...]:
    """Build scales from ``scale_items`` rows, dropping exact copies."""
    grouped: dict[tuple[str, str], list[Item]] = {}
    for r in rows:
        item = Item(r["item"], bool(r["reversed"]), int(r["min_value"]), int(r["max_value"]))
        members = grouped.setdefault((r["instrument"], r["scale"]), [])
        if item not in members:
            members.append(item)
    scales = []
    for (instrument, name), items in grouped.items():
        rule = INSTRUMENT_RULES[instrument]
        items.sort(key=lambda it: (_item_number(it.column), it.column))
        scales.append(Scale(name, instrument, tuple(items), rule.aggregate, rule.rebase, name + rule.suffix))
    scales.sort(key=lambda s: (s.aggregate != "mean", _order_key(s.name, TRAIT_ORDER + SCALE_ORDER)))
    return tuple(scales)


def _item_number(column: str) -> int:
    digits = "".join(ch for ch in column if ch.isdigit())
    return int(digits) if digits else 0


def bands_from_rows(rows) -> tuple[BandScheme, ...]:
    grouped: dict[str, dict[int, Band]] = {}
    for r in rows:
        hi = None if r["hi"] is None else int(r["hi"])
        grouped.setdefault(r["scale"], {})[int(r["position"])] = Band(r["band"], int(r["position"]), int(r["lo"]), hi)
    return tuple(
        BandScheme(scale, tuple(sorted(bands.values(), key=lambda b: b.position)))
        for scale, bands in grouped.items()
    )


def codebooks_from_rows(rows) -> tuple[Codebook, ...]:
    grouped: dict[str, list[tuple[int, str, int]]] = {}
    for r in rows:
        entry = (int(r["code"]), r["label"], int(r["position"]))
        entries = grouped.setdefault(r["codebook"], [])
        if entry not in entries:
            entries.append(entry)
    books = [Codebook(name, tuple(sorted(e, key=lambda t: (t[2], t[0])))) for name, e in grouped.items()]
    books.sort(key=lambda c: _order_key(c.name, CODED_COLUMNS))
    return tuple(books)


def load_scoring_spec(scale_items: DataFrame, score_bands: DataFrame) -> ScoringSpec:
    """The published scoring key, as stored in the specification tables."""
    scales = scales_from_rows(_bounded_rows(scale_items, "scale_items"))
    bands = bands_from_rows(_bounded_rows(score_bands, "score_bands"))
    return ScoringSpec(scales=scales, bands=bands)


def load_decode_spec(codebooks: DataFrame) -> DecodeSpec:
    return DecodeSpec(codebooks_from_rows(_bounded_rows(codebooks, "codebooks")))


def read_specs(spark: SparkSession, base: str) -> tuple[ScoringSpec, DecodeSpec]:
    """Load the scoring key and codebooks stored under ``base``."""
    scoring = load_scoring_spec(
        spark.read.parquet(f"{base}/scale_items.parquet"),
        spark.read.parquet(f"{base}/score_bands.parquet"),
    )
    decode = load_decode_spec(spark.read.parquet(f"{base}/codebooks.parquet"))
    return scoring, decode


# ---------------------------------------------------------------------------
# The original analysis's arithmetic ("as coded"), kept so its published
# figures can be recomputed. Values below are the original analysis's own constants.
# ---------------------------------------------------------------------------

# DASS item numbers per scale, as keyed in the original analysis (items Q<n>A).
AS_CODED_DASS_ITEMS = {
    "depression": (3, 5, 10, 13, 16, 17, 21, 24, 26, 31, 34, 37, 38, 42),
    "anxiety": (2, 4, 7, 9, 15, 19, 20, 23, 25, 28, 30, 36, 40, 41),
    "stress": (1, 6, 8, 11, 12, 14, 18, 22, 27, 29, 32, 33, 35, 39),
}

# TIPI item pairs per trait as the original analysis computes them; a negative number
# marks a reverse-scored item. Openness repeats Extraversion's items.
AS_CODED_TIPI_ITEMS = {
    "Extraversion": (1, -6),
    "Agreeableness": (-2, 7),
    "Conscientiousness": (3, -8),
    "Emotional_Stability": (-4, 9),
    "Openness_to_Experiences": (1, -6),
}

# Lower cut of each severity band (Normal, Mild, Moderate, Severe); every
# other value, negative and NULL included, is Extremely Severe.
AS_CODED_SEVERITY_CUTS = {
    "depression": (0, 10, 14, 21, 28),
    "anxiety": (0, 8, 10, 15, 20),
    "stress": (0, 15, 19, 26, 33),
}
SEVERITY_LABELS = ("Normal", "Mild", "Moderate", "Severe", "Extremely Severe")

# Age ranges as coded: ages 24 and 34 fall through to the last label.
AS_CODED_AGE_BANDS = (("Below 18", 0, 18), ("18-24", 18, 24), ("25-34", 25, 34))
AS_CODED_AGE_FALLBACK = "35 and above"

# The original analysis's education codebook: code 3 twice, no code 4.
AS_CODED_EDUCATION = ((1, "< High school", 0), (2, "High school", 1), (3, "University", 2), (3, "Graduate", 3))


def as_coded_scoring_spec() -> ScoringSpec:
    scales = []
    for name, numbers in AS_CODED_TIPI_ITEMS.items():
        items = tuple(Item(f"TIPI{abs(n)}", n < 0, 1, 7) for n in numbers)
        scales.append(Scale(name, "TIPI", items, "mean", False, name))
    for name, numbers in AS_CODED_DASS_ITEMS.items():
        items = tuple(Item(f"Q{n}A", False, 1, 4) for n in numbers)
        scales.append(Scale(name, "DASS", items, "sum", True, f"{name}_score"))
    bands = []
    for name, cuts in AS_CODED_SEVERITY_CUTS.items():
        ranges = tuple(
            Band(SEVERITY_LABELS[i], i, cuts[i], cuts[i + 1]) for i in range(len(cuts) - 1)
        )
        top = Band(SEVERITY_LABELS[-1], len(cuts) - 1, cuts[-1], None)
        bands.append(BandScheme(name, ranges, fallback=top))
    age = tuple(Band(label, i, lo, hi) for i, (label, lo, hi) in enumerate(AS_CODED_AGE_BANDS))
    bands.append(BandScheme("age", age, fallback=Band(AS_CODED_AGE_FALLBACK, len(age), 0, None)))
    return ScoringSpec(scales=tuple(scales), bands=tuple(bands), range_check=False)


def as_coded_decode_spec(published: DecodeSpec) -> DecodeSpec:
    """The original analysis's codebooks: the published ones with its education book."""
    books = []
    for book in published.codebooks:
        if book.name == "education":
            book = replace(book, entries=AS_CODED_EDUCATION, allow_repeated_codes=True)
        books.append(book)
    return DecodeSpec(tuple(books))

"""Porter (1980) suffix stripping as staged Spark expressions.

The stemmer follows the published algorithm with the extensions of the default
mode of the most widely used implementation: words of two letters or fewer are unchanged, a small table
of irregular words, ``-ies``/``-ied`` on four-letter words become ``-ie``, ``y``
turns into ``i`` only after a consonant that is not the first letter, step 2
also handles ``alli`` (first, then re-run), ``bli``, ``fulli`` and ``logi``, and
a two-letter vowel-consonant stem counts as consonant-vowel-consonant.

Design: stemming is applied to *distinct* tokens (see
``operators.tokens.stem_dictionary``), so its cost does not grow with the
corpus. Each step is its own projection over columns ``w`` (the word so far)
and ``cv`` (its consonant/vowel pattern, 'c'/'v' per letter). The measure of
any prefix of ``w`` is read from the prefix of ``cv``; ``cv`` is recomputed
after steps that append letters. Keeping the steps in separate projections
keeps each expression small; Spark does not merge projections whose
non-trivial outputs are used several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Irregular words and their stems, applied before any rule.
IRREGULAR_STEMS = {
    "skies": "sky", "sky": "sky",
    "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news",
    "innings": "inning", "inning": "inning",
    "outings": "outing", "outing": "outing",
    "cannings": "canning", "canning": "canning",
    "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}

# Step 2 rules (suffix, replacement), in order; all need measure > 0 of the stem.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("fulli", "ful"),
]
# Step 3 rules, in order; all need measure > 0 of the stem.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
# Step 4 suffixes, in order; all need measure > 1 of the stem ('ion' also needs s/t before it).
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _cv(w: Column) -> Column:
    """Consonant/vowel pattern: a e i o u are vowels; y is a vowel after a consonant."""

    def step(acc: Column, ch: Column) -> Column:
        after_vowel = (acc == "") | (F.substring(acc, -1, 1) == "v")
        kind = (F.when(ch.isin("a", "e", "i", "o", "u"), F.lit("v"))
                .when(ch == "y", F.when(after_vowel, F.lit("c")).otherwise(F.lit("v")))
                .otherwise(F.lit("c")))
        return F.concat(acc, kind)

    return F.when(F.length(w) == 0, F.lit("")).otherwise(
        F.aggregate(F.split(w, ""), F.lit(""), step))


def _drop(s: Column, n) -> Column:
    """All but the last n characters (n an int or a Column)."""
    if isinstance(n, int) and n == 0:
        return s
    return F.left(s, F.length(s) - n)


def _measure(cv_prefix: Column) -> Column:
    """Number of vowel-consonant transitions in a cv pattern."""
    return (F.length(cv_prefix) - F.length(F.replace(cv_prefix, F.lit("vc"), F.lit("")))) / 2


def _m(cv: Column, n: int) -> Column:
    """Measure of the word without its last n letters."""
    return _measure(_drop(cv, n))


def _has_vowel(cv_prefix: Column) -> Column:
    return F.instr(cv_prefix, "v") > 0


def _ends_cvc(word: Column, cv_prefix: Column) -> Column:
    return (
        (F.length(cv_prefix) >= 3)
        & (F.substring(cv_prefix, -3, 3) == "cvc")
        & ~F.substring(word, -1, 1).isin("w", "x", "y")
    ) | ((F.length(cv_prefix) == 2) & (cv_prefix == "vc"))


def _ends_double_consonant(word: Column, cv_prefix: Column) -> Column:
    return (
        (F.length(word) >= 2)
        & (F.substring(word, -1, 1) == F.substring(word, -2, 1))
        & (F.substring(cv_prefix, -1, 1) == "c")
    )


def _rule_list(w: Column, cv: Column, rules: list[tuple[str, str]], cond) -> Column:
    """First rule whose suffix matches decides: replace when cond holds, else keep."""
    expr = None
    for suffix, repl in rules:
        n = len(suffix)
        new = F.concat(_drop(w, n), F.lit(repl)) if repl else _drop(w, n)
        branch = F.when(cond(n, suffix), new).otherwise(w)
        expr = (F.when(w.endswith(suffix), branch) if expr is None
                else expr.when(w.endswith(suffix), branch))
    return expr.otherwise(w)


def _step1a(w: Column) -> Column:
    return (
        F.when(w.endswith("ies") & (F.length(w) == 4), F.concat(_drop(w, 3), F.lit("ie")))
        .when(w.endswith("sses"), _drop(w, 2))
        .when(w.endswith("ies"), _drop(w, 2))
        .when(w.endswith("ss"), w)
        .when(w.endswith("s"), _drop(w, 1))
        .otherwise(w)
    )


def _step1b(w: Column, cv: Column) -> Column:
    ed_ok = w.endswith("ed") & _has_vowel(_drop(cv, 2))
    ing_ok = w.endswith("ing") & _has_vowel(_drop(cv, 3))
    # The intermediate stem is a prefix of w, so its pattern is a prefix of cv.
    cut = F.when(w.endswith("ed"), F.lit(2)).otherwise(F.lit(3))
    stem = _drop(w, cut)
    stem_cv = _drop(cv, cut)
    last = F.substring(stem, -1, 1)
    after = (
        F.when(stem.endswith("at") | stem.endswith("bl") | stem.endswith("iz"),
               F.concat(stem, F.lit("e")))
        .when(_ends_double_consonant(stem, stem_cv),
              F.when(~last.isin("l", "s", "z"), _drop(stem, 1)).otherwise(stem))
        .when((_measure(stem_cv) == 1) & _ends_cvc(stem, stem_cv), F.concat(stem, F.lit("e")))
        .otherwise(stem)
    )
    return (
        F.when(w.endswith("ied") & (F.length(w) == 4), F.concat(_drop(w, 3), F.lit("ie")))
        .when(w.endswith("ied"), F.concat(_drop(w, 3), F.lit("i")))
        .when(w.endswith("eed"), F.when(_m(cv, 3) > 0, _drop(w, 1)).otherwise(w))
        .when(ed_ok | ing_ok, after)
        .otherwise(w)
    )


def _step1c(w: Column, cv: Column) -> Column:
    # y -> i when the letter before y is a consonant and is not the first letter.
    cond = (F.length(w) > 2) & (F.substring(cv, -2, 1) == "c")
    return F.when(w.endswith("y") & cond, F.concat(_drop(w, 1), F.lit("i"))).otherwise(w)


def _step2_alli(w: Column, cv: Column) -> Column:
    """alli -> al first (when the stem has measure > 0); step 2 then runs on the result."""
    return F.when(w.endswith("alli") & (_m(cv, 4) > 0), _drop(w, 2)).otherwise(w)


def _step2(w: Column, cv: Column) -> Column:
    def cond(n: int, suffix: str) -> Column:
        # logi keeps its l with the stem: the measure is taken of the word minus 'ogi'.
        return _m(cv, 3) > 0 if suffix == "logi" else _m(cv, n) > 0

    return _rule_list(w, cv, STEP2_RULES + [("logi", "log")], cond)


def _step3(w: Column, cv: Column) -> Column:
    return _rule_list(w, cv, STEP3_RULES, lambda n, s: _m(cv, n) > 0)


def _step4(w: Column, cv: Column) -> Column:
    def cond(n: int, suffix: str) -> Column:
        base = _m(cv, n) > 1
        if suffix == "ion":
            return base & F.substring(_drop(w, n), -1, 1).isin("s", "t")
        return base

    return _rule_list(w, cv, [(s, "") for s in STEP4_SUFFIXES], cond)


def _step5a(w: Column, cv: Column) -> Column:
    stem = _drop(w, 1)
    stem_cv = _drop(cv, 1)
    m = _measure(stem_cv)
    keep_e = ~((m > 1) | ((m == 1) & ~_ends_cvc(stem, stem_cv)))
    return F.when(w.endswith("e") & ~keep_e, stem).otherwise(w)


def _step5b(w: Column, cv: Column) -> Column:
    return F.when(w.endswith("ll") & (_m(cv, 1) > 1), _drop(w, 1)).otherwise(w)


def with_porter_stem(df: DataFrame, token_col: str = "token", stem_col: str = "stem") -> DataFrame:
    """Add ``stem_col`` holding the Porter stem of ``token_col``.

    Intended for a table of distinct tokens; every step is a separate projection.
    """
    others = [c for c in df.columns if c not in (token_col, stem_col)]
    keep = [F.col(c) for c in others] + [F.col(token_col)]
    w, cv = F.col("_w"), F.col("_cv")
    irregular = F.create_map(*[F.lit(x) for kv in IRREGULAR_STEMS.items() for x in kv])
    t = F.col(token_col)
    staged = df.select(
        *keep,
        F.when(t.isNull(), F.lit(None))
        .when(t.isin(*IRREGULAR_STEMS), irregular[t])
        .when(F.length(t) <= 2, t)
        .otherwise(F.lit(None)).alias("_fixed"),
        t.alias("_w"),
    )

    def stage(fn, with_cv: bool) -> DataFrame:
        base = staged.select(*keep, "_fixed", "_w", _cv(w).alias("_cv")) if with_cv else staged
        return base.select(*keep, "_fixed", (fn(w, cv) if with_cv else fn(w)).alias("_w"))

    staged = stage(_step1a, False)
    for fn in (_step1b, _step1c, _step2_alli, _step2, _step3, _step4, _step5a, _step5b):
        staged = stage(fn, True)
    return staged.select(*keep, F.coalesce(F.col("_fixed"), w).alias(stem_col))

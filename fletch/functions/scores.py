"""Score keys used by the winner rules.

Scores are stored as text ('6', '6 10+', '4(19)', '5 9,9', 'D', 'w/o'). Each
rule reads them into a comparable key built from native expressions; arrays
compare element by element with a prefix ordering before its extensions,
and structs compare field by field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fletch.functions.text import collapse_ws, strip_ws



def digit_key(score: Column) -> Column:
    """All runs of ASCII digits as integers, in order ('4(19)' -> [4, 19])."""
    runs = F.regexp_extract_all(F.coalesce(score, F.lit("")), F.lit("([0-9]+)"), 1)
    return F.transform(runs, lambda r: r.try_cast("bigint"))


def first_digit_run(c: Column) -> Column:
    """First run of ASCII digits as an integer, -1 when there is none."""
    run = F.regexp_extract(F.coalesce(c, F.lit("")), "([0-9]+)", 1)
    return F.when(run == "", F.lit(-1)).otherwise(run.try_cast("int"))


def integer_score(score: Column) -> Column:
    """The score as a number when it is only ASCII digits after trimming."""
    s = strip_ws(F.coalesce(score, F.lit("")))
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("decimal(38,0)"))


def shootoff_pair(score: Column) -> Column:
    """(base, tiebreak): 'N' -> (N, -1); 'N T' with T of digits, X, x, + or *
    -> (N, t) where t is 11 for X, else T's first digit run, else 1 when T has
    + or *, else 0; anything else -> (-1, -1)."""
    s = collapse_ws(score)
    head = F.regexp_extract(s, "^([0-9]+)", 1).try_cast("int")
    tail = F.regexp_extract(s, "^[0-9]+ ([0-9Xx+*]+)$", 1)
    tail_digits = F.regexp_extract(tail, "([0-9]+)", 1)
    tiebreak = (F.when(tail.isin("X", "x"), F.lit(11))
                .when(tail_digits != "", tail_digits.try_cast("int"))
                .when(tail.rlike(r"[+*]"), F.lit(1))
                .otherwise(F.lit(0)))
    base = (F.when(s.rlike("^[0-9]+$"), head)
            .when(s.rlike("^[0-9]+ [0-9Xx+*]+$"), head)
            .otherwise(F.lit(-1)))
    tb = (F.when(s.rlike("^[0-9]+$"), F.lit(-1))
          .when(s.rlike("^[0-9]+ [0-9Xx+*]+$"), tiebreak)
          .otherwise(F.lit(-1)))
    return F.struct(base.alias("base"), tb.alias("tiebreak"))


def normalized_score(score: Column) -> Column:
    """'6 10' -> '6^10', '6 x' -> '6^X'; other text is returned cleaned."""
    s = collapse_ws(score)
    return F.when(s.rlike("^[0-9]+ [0-9Xx+*]+$"),
                  F.concat(F.regexp_extract(s, "^([0-9]+)", 1), F.lit("^"),
                           F.upper(F.regexp_extract(s, "^[0-9]+ (.*)$", 1)))).otherwise(s)


def starred_key(score: Column) -> Column:
    """(first number, (tiebreak number, marked)) for the starred rule.

    The score is split at white space: its first token is the score and the
    rest the tail. The tiebreak is read from the score token when it holds
    + or *, else from the first tail token that does, else (-1, 0).
    """
    tokens = F.filter(F.split(collapse_ws(F.coalesce(score, F.lit(""))), " "), lambda t: t != "")
    head = F.get(tokens, 0)
    tail = F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1)))
    marked_tail = F.get(F.filter(tail, lambda t: t.rlike(r"[+*]")), 0)
    primary = first_digit_run(head)
    tb_num = (F.when(F.coalesce(head, F.lit("")).rlike(r"[+*]"), first_digit_run(head))
              .when(marked_tail.isNotNull(), first_digit_run(marked_tail))
              .otherwise(F.lit(-1)))
    tb_flag = (F.when(F.coalesce(head, F.lit("")).rlike(r"[+*]") | marked_tail.isNotNull(), F.lit(1))
               .otherwise(F.lit(0)))
    return F.struct(primary.alias("primary"),
                    F.struct(tb_num.alias("n"), tb_flag.alias("m")).alias("tiebreak"))

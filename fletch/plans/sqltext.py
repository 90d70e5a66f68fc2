"""SQL text fragments for the SQL statements that accompany some jobs.

Such a statement says what a job returns in plain SQL over the stored
tables (registered as views under their own names); the tests run it with
DuckDB and compare it with the Spark result. DuckDB's regular expressions
treat \\s as ASCII only, so Unicode white space is spelled out.
"""

WS = r"[\t\n\v\f\r\x{85}\pZ]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return strip(f"regexp_replace({x}, '{WS}+', ' ', 'g')")


def no_parens(x: str) -> str:
    inner = f"regexp_replace({x}, '{WS}*\\([^)]*\\)', '', 'g')"
    return strip(f"regexp_replace({inner}, '{WS}*/{WS}*', ' / ', 'g')")


def role_names(x: str) -> str:
    """Distinct cleaned member names of one role value, as a list."""
    return (f"list_distinct(list_filter(list_transform(string_split({no_parens(x)}, ' / '), "
            f"lambda n: upper({collapse('n')})), lambda n: n <> ''))")


def digit_key(x: str) -> str:
    return f"list_transform(regexp_extract_all(coalesce({x}, ''), '[0-9]+'), lambda d: d::BIGINT)"


def valid_dob(x: str) -> str:
    """Birth date from d.m.yyyy text, null when malformed or not a real date."""
    t = strip(x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%d.%m.%Y')::DATE END")


DISTINCT_LINES = "SELECT DISTINCT * FROM match_rows"

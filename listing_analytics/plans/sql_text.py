"""SQL spellings of the text rules, for the plain-SQL statements of results.

They use RE2 regular expressions and standard SQL functions, so the statements
run on an engine other than Spark.
"""

from __future__ import annotations

# The 29 whitespace code points of Python's str.isspace(), as an RE2 class body.
WS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def strip(expr: str) -> str:
    """Remove outer whitespace of the 29-character set."""
    return f"regexp_replace({expr}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def norm(expr: str) -> str:
    """null or '' gives 'unknown'; else lower, keep a-z 0-9 whitespace, strip."""
    kept = f"regexp_replace(lower({expr}), '[^a-z0-9{WS}]', '', 'g')"
    return f"(CASE WHEN ({expr}) IS NULL OR ({expr}) = '' THEN 'unknown' ELSE {strip(kept)} END)"


def filled_title(col: str = "title") -> str:
    return f"coalesce(trim({col}, ' '), 'unknown')"


def filled_category(col: str = "main_category") -> str:
    return f"coalesce(lower(trim({col}, ' ')), 'unknown')"


def joined_description(col: str = "description") -> str:
    return f"coalesce(array_to_string(list_filter({col}, lambda x: x IS NOT NULL), ' '), '')"


def words(expr: str) -> str:
    """List of maximal runs of non-whitespace characters."""
    return f"regexp_extract_all({expr}, '[^{WS}]+')"


def trust(rating: str = "average_rating", count: str = "rating_number") -> str:
    return (
        f"(CASE WHEN {rating} IS NULL THEN NULL WHEN {count} IS NULL OR {count} < 10 "
        f"THEN {rating} * CAST(0.8 AS DOUBLE) ELSE {rating} END)"
    )


CLEANED_SELECT = f"""
    {filled_category()} AS main_category,
    {filled_title()} AS title,
    coalesce(average_rating, CAST(0 AS DOUBLE)) AS average_rating,
    coalesce(rating_number, 0) AS rating_number,
    features,
    coalesce(description, []::VARCHAR[]) AS description,
    coalesce(price, CAST(0 AS DOUBLE)) AS price,
    coalesce(images, []) AS images,
    coalesce(videos, []::VARCHAR[]) AS videos,
    store, categories, details, parent_asin, bought_together,
    {norm(filled_title())} AS clean_title,
    {joined_description()} AS description_joined,
    {norm(joined_description())} AS clean_description
"""

# Cleaned listings as a subquery.
CLEANED = f"(SELECT {CLEANED_SELECT} FROM listings)"

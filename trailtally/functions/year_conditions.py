"""Detect whether a query's reads of the event table are filtered by year, using built-in regex functions.

Predicates that exclude some years are replaced with a marker, ``@alias``. Parentheses are then reduced innermost
first: each subquery is extracted as a separate block, and a marker is kept only if it must hold for every row. Any
other use of the year column becomes ``?``, which classifies the read as undecided to avoid misclassifying it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailtally.functions.sql_text import STRING_LITERAL, bare_statement
from trailtally.schemas import EVENT_TABLE, YEAR_COLUMN

RESTRICTED = "restricted"
UNRESTRICTED = "unrestricted"
UNDECIDED = "undecided"

# SQL tokens that start a predicate, separate statements or set operation branches, and end a predicate.
_PREDICATE_START = r"(?:where|on|and|or|\()"
_QUERY_SEPARATORS = "union|intersect|except|minus|;"
_CLAUSES = rf"(?:where|join|inner|left|right|full|cross|semi|anti|group|order|sort|having|limit|window|{_QUERY_SEPARATORS})"

_YEAR = rf"(?:\w++\.)?{YEAR_COLUMN}"
_YEAR_REFERENCE = rf"[@?]|{YEAR_COLUMN}"
_PREDICATE_TEMPLATE = (
    rf"(?<= {_PREDICATE_START} )%s(?= (?:(?:and|or|\)|{_CLAUSES}) |$))"
)
_TODAY = r"current_(?:date|timestamp)(?: \( \))?"
_PAST_DATE = rf"{_TODAY}(?: - (?:interval )?\S++(?: [a-z]++)?)?|(?:date_sub|date_add|add_months) \( {_TODAY} , \S++ \)"
_CONSTANT = rf"(?:\d++|year \( (?:{_PAST_DATE}) \)(?: - \d++)?)"
_TABLE = rf"(?:\w++\.)*+{EVENT_TABLE}"
_TABLE_READ = rf"(?<= from | join | , )(?:\( )*+(?:\w++\.)*+(?={EVENT_TABLE} )"
_TABLE_READ_WITH_ALIAS = (
    rf"{_TABLE_READ}(?:\w++(?: as)? (?!(?:on|using|{_CLAUSES}) ))?(\w++)"
)


def normalize_sql(sql: Column) -> Column:
    """Lowercase the SQL, put single spaces around tokens, and empty non-numeric string literals."""
    literal_pattern = rf"""`([^`]*+)`?|'(\d++)'|(?=(['"]))(?:{STRING_LITERAL})"""
    rules = [
        (literal_pattern, "$1$2$3$3"),
        (r"[{}@?]", " "),
        (r"[(),;]|[<>=!]++", " $0 "),
        (r"\s++", " "),
    ]
    return _apply_rewrite_rules(
        F.concat(F.lit(" "), F.lower(bare_statement(sql)), F.lit(" ")), rules
    )


def count_table_reads(sql: Column) -> Column:
    """Count the event table reads in the output of ``normalize_sql``."""
    return F.regexp_count(sql, F.lit(_TABLE_READ_WITH_ALIAS))


def classify_table_reads(sql: Column, first_year: int, last_year: int) -> Column:
    """Classify each read in ``normalize_sql`` output against the table's year range, skipping unparseable blocks."""
    initial_state = F.struct(
        _marked(sql, first_year, last_year).alias("rest"),
        F.array().cast("array<string>").alias("inner"),
    )
    iterations = F.sequence(F.lit(0), F.regexp_count(sql, F.lit(r"\(")))

    def classify_all_blocks(state: Column) -> Column:
        def classify_blocks(blocks: Column, nested: bool) -> Column:
            branches = F.split(blocks, rf"(?<= )(?:{_QUERY_SEPARATORS})(?= )")
            return F.flatten(
                F.transform(
                    F.transform(branches, _simplify_filter_clauses),
                    lambda block: _classify_block_reads(block, sql, nested),
                )
            )

        return F.concat(
            classify_blocks(state["rest"], nested=False),
            classify_blocks(F.array_join(state["inner"], ";"), nested=True),
        )

    return F.aggregate(
        iterations,
        initial_state,
        lambda state, _: _reduce_innermost_parentheses(state),
        classify_all_blocks,
    )


def _apply_rewrite_rules(text: Column, rules: list[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _build_max_year_pattern(year: int) -> str:
    """Build a regex matching integers less than or equal to a four-digit year."""
    digits = str(year)
    earlier_year_patterns = (
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{3 - i}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return rf"(?:-\d++|\d{{1,3}}|{'|'.join(earlier_year_patterns)}|{year})\b"


def _marked(sql: Column, first_year: int, last_year: int) -> Column:
    lower_bound = _build_max_year_pattern(first_year)
    upper_bound = rf"(?!{_build_max_year_pattern(last_year - 1)})\d++"
    always_true = (
        rf">= {lower_bound}|> {_build_max_year_pattern(first_year - 1)}|<= {upper_bound}|< (?!{_build_max_year_pattern(last_year)})\d++"
        rf"|between {lower_bound} and {upper_bound}|is not null"
    )
    selective_comparison = rf"(?:==?|[<>]=?) {_CONSTANT}|between {_CONSTANT} and {_CONSTANT}|in \( {_CONSTANT}(?: , {_CONSTANT})*+ \)"
    flipped_ops = {"=": "=", "<": ">", "<=": ">=", ">": "<", ">=": "<="}
    rules = [
        (rf" as {YEAR_COLUMN} ", " "),
        (rf"\bcast \( ({_YEAR}) as (?:smallint|int|integer|bigint|long) \)", "$1"),
        (rf"(?<= {_PREDICATE_START} )\( ({_YEAR}) \)", "$1"),
        *(
            (
                _PREDICATE_TEMPLATE % rf"({_CONSTANT}) {op} ({_YEAR})",
                f"$2 {flipped_ops[op]} $1",
            )
            for op in flipped_ops
        ),
        (_PREDICATE_TEMPLATE % rf"{_YEAR} (?:{always_true})", "true"),
        (
            _PREDICATE_TEMPLATE
            % rf"(?:(\w++)\.)?{YEAR_COLUMN} (?:{selective_comparison})",
            "@$1",
        ),
    ]
    return _apply_rewrite_rules(sql, rules)


def _simplify_predicates(text: Column) -> Column:
    """Reduce each expression in braces to the year constraints it guarantees."""
    non_case_start = r"\{(?![^}]* case )"
    non_or_tokens = r"(?: (?!or )[^ }]++)*+"
    branch_without_year = rf"(?: (?!or |\S*(?:{_YEAR_REFERENCE}))[^ }}]++)++"
    # In order: only ANDs; an OR whose branches all start with the same marker; an OR with a branch that ignores the year.
    rules = [
        (_PREDICATE_TEMPLATE % rf"{non_case_start}(?![^}}]* or ) ([^}}]*) \}}", "$1"),
        (
            _PREDICATE_TEMPLATE
            % rf"{non_case_start} (@\w*+){non_or_tokens}(?: or \1(?= ){non_or_tokens})++ \}}",
            "$1",
        ),
        (
            _PREDICATE_TEMPLATE
            % rf"{non_case_start}(?:[^}}]*? or)?{branch_without_year} (?:or [^}}]*+)?\}}",
            "true",
        ),
        (rf"\{{(?=[^}}]*?(?:{_YEAR_REFERENCE}))[^}}]*+\}}", "?"),
        (r"\{[^}]*+\}", "''"),
    ]
    return _apply_rewrite_rules(text, rules)


def _reduce_innermost_parentheses(state: Column) -> Column:
    token = rf"(?!over |distinct |from )(?:(?!{_YEAR_REFERENCE})[^ }}])++"
    # Treat a derived table that only projects and filters, and keeps the year column, as the base table.
    passthrough_subquery = (
        rf"(?<= from | join )\{{ select(?: {token})*?(?<= select| ,) (?:\w++\.)?(?:\*|{YEAR_COLUMN})(?= , | from )"
        rf"(?: {token})*+ from {_TABLE}(?: as)?(?: (?!where )\w++)?(?: where(?: (?!{_CLAUSES} ){token})++)? \}}"
    )
    subquery = r"\{( (?:select|with|from) [^}]*+)\}"
    rewritten_sql = _apply_rewrite_rules(
        state["rest"], [(r"\(([^()]*+)\)", "{$1}"), (passthrough_subquery, EVENT_TABLE)]
    )
    next_state = F.struct(
        _simplify_predicates(
            F.regexp_replace(rewritten_sql, subquery, "subquery")
        ).alias("rest"),
        F.concat(
            state["inner"], F.regexp_extract_all(rewritten_sql, F.lit(subquery), 1)
        ).alias("inner"),
    )
    return F.when(state["rest"].contains(")"), next_state).otherwise(state)


def _simplify_filter_clauses(block: Column) -> Column:
    return _simplify_predicates(
        F.regexp_replace(
            block, rf"(?<= where | on )(.+?)(?= (?:{_CLAUSES} |$))", "{ $1 }"
        )
    )


def _classify_block_reads(block: Column, sql: Column, nested: bool) -> Column:
    conditions = F.regexp_replace(
        block, r"^.*? from | (?:group|order) by .*?(?= having |$)", " "
    )
    may_expose_year = block.rlike(rf"\?|{YEAR_COLUMN}") | block.rlike(
        r"[ .]\* |^ from "
    ) & sql.contains(YEAR_COLUMN)

    def classify_read(alias: Column) -> Column:
        marker = F.concat(F.lit(" @(?:"), alias, F.lit(")? "))
        # An outer join's condition filters only the non-preserved side.
        left_join_prefix = F.concat(
            F.lit(rf" left (?:\w++ )?join (?:{_TABLE}(?: as)? )?"),
            alias,
            F.lit(rf" on(?: (?!{_CLAUSES} )\S++)*?"),
        )
        filter_prefix = F.when(
            block.rlike(" (?:left|right|full|anti) "), " where\\b.*"
        ).otherwise("")
        is_restricted = F.regexp_like(
            block,
            F.concat(
                F.lit("(?:"),
                filter_prefix,
                F.lit("|"),
                left_join_prefix,
                F.lit(")"),
                marker,
            ),
        )
        is_ambiguous = (
            F.regexp_like(conditions, marker)
            | conditions.rlike(rf"\?|{YEAR_COLUMN}")
            | F.lit(nested) & may_expose_year
        )
        return (
            F.when(is_restricted, RESTRICTED)
            .when(is_ambiguous, UNDECIDED)
            .otherwise(UNRESTRICTED)
        )

    return F.transform(
        F.regexp_extract_all(block, F.lit(_TABLE_READ_WITH_ALIAS), 1), classify_read
    )

"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

TRAINING_END = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
NOTE_SYMBOL = """CASE WHEN contains(lower(note), 'no infection') THEN 'No Infection'
                      WHEN contains(lower(note), 'infection') THEN 'Infection' ELSE 'Unknown' END"""


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def nullify_non_finite(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that replaces non-finite values in ``columns`` with null."""
    return f"(SELECT * REPLACE ({format_each('IF(isfinite({0}), {0}, NULL) AS {0}', columns)}) FROM {table})"


def unpivot(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``name`` and ``value``, with non-finite values set to null."""
    select_template = f"SELECT *, '{{0}}' AS name, IF(isfinite({{0}}), {{0}}::DOUBLE, NULL) AS value FROM {table}"
    return f"({format_each(select_template, columns, ' UNION ALL ')})"


def inside_fences(window: str = "", value: str = "{0}", fitted: str = "{0}") -> str:
    """Build a template that checks if ``value`` is within the interpolated IQR bounds of ``fitted`` over a window."""
    q1, q3 = (
        f"quantile_cont({fitted}::DOUBLE, {quantile}) OVER ({window})"
        for quantile in (0.25, 0.75)
    )
    return f"({value} BETWEEN round({q1} - 1.5 * ({q3} - {q1}), 9) AND round({q3} + 1.5 * ({q3} - {q1}), 9))"


def z_score(
    fitted: str = "{0}", stddev_func: str = "stddev_pop", window: str = ""
) -> str:
    """Build a z-score template using the mean and standard deviation of ``fitted`` over a window."""
    over = f"({fitted}) OVER ({window})"
    return f"IF(min{over} = max{over}, 0 * {{0}}, ({{0}} - avg{over}) / {stddev_func}{over})"


def shuffle_rank(key: str, seed: int = 42, within: str = "1") -> str:
    """Build an expression for a row's zero-based rank, ordered by the seeded hash of its key."""
    return f"(row_number() OVER (PARTITION BY {within} ORDER BY md5('{seed}:' || {key})) - 1)"


def best_posterior(scores: str, keys: str) -> str:
    """Build SQL for each key's ``prediction`` and posterior ``probability`` from ``label`` and log ``score`` rows."""
    return f"""
        SELECT {keys}, first(label ORDER BY score DESC, label) AS prediction, 1 / sum(exp(score - best)) AS probability
        FROM (SELECT *, max(score) OVER (PARTITION BY {keys}) AS best FROM {scores}) GROUP BY {keys}"""

"""DuckDB SQL fragments shared across report queries."""


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to two decimal places, half away from zero. DuckDB divides
    decimals as doubles, so the division uses integer cents."""
    a, b = (f"abs(({amount}) * 100)::HUGEINT" for amount in (numerator, denominator))
    basis_points = f"(20000 * {a} + {b}) // nullif(2 * {b}, 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({basis_points}))::DECIMAL(34, 0) * 0.01)"


def match_key(name_col: str) -> str:
    return f"trim(regexp_replace(lower({name_col}), '[ \\t\\n\\r\\x{{a0}}]+', ' ', 'g'), ' ')"

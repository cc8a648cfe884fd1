"""SQL string fragments for use inside larger expressions, such as lambdas."""

MONEY = "decimal(18,2)"


def cents(amount: str) -> str:
    """Convert money to integer cents: as exact as a decimal, but much faster to add and compare."""
    return f"bigint({amount} * 100)"


def cents_to_money(amount_in_cents: str) -> str:
    """Convert integer cents to the `MONEY` decimal type."""
    return f"cast(({amount_in_cents}) * 0.01BD AS {MONEY})"


def array_sum(values: str, data_type: str = "double") -> str:
    """Sum an array, returning 0 if it is empty."""
    add = f"(_sum, _value) -> cast(_sum + _value AS {data_type})"
    return f"aggregate({values}, cast(0 AS {data_type}), {add})"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, evaluating it only once even if a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def uniform(*keys: str) -> str:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1).

    Unlike `rand`, the result is independent of row order, partitioning and task retries.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52}D)"


def chain_selects(query: str, *steps: str) -> str:
    """Build a nested query where each step, a `SELECT` without `FROM`, reads the previous one."""
    for step in steps:
        select_clause, *group_by_parts = step.partition("GROUP BY")
        query = f"{select_clause} FROM ({query}) {''.join(group_by_parts)}"
    return query

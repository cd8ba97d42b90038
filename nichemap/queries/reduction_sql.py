"""DuckDB SQL for :mod:`nichemap.queries.reduction`."""

_Z_SCORES = ", ".join(
    f"coalesce((c{i}::DOUBLE - avg(c{i}) OVER ()) / nullif(stddev_pop(c{i}) OVER (), 0), 0) AS c{i}"
    for i in range(1, 11)
)

STANDARDIZED_COMPONENTS = f"SELECT business_id, {_Z_SCORES} FROM business_vectors"

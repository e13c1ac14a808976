"""Pair generation from array columns, distributing large arrays across tasks to avoid skew."""

from pyspark.sql import DataFrame

from tillworks.operators.frames import with_columns, repartition_for_explode

TILE_SIZE = 128


def explode_pairs(
    df: DataFrame, array_column: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Explode an array column of sorted, distinct elements into one row per pair with ``first < second``.

    The upper triangle of each array's pair matrix is split into ``tile_size`` by ``tile_size`` tiles. Tiles are
    repartitioned before they are exploded, so arrays of any size are handled without truncation and no row produces
    more than ``tile_size ** 2`` pairs. Callers should group identical arrays first and aggregate the pairs immediately.
    """
    last_tile_index = f"int((size({array_column}) - 1) / {tile_size})"
    tile_rows = with_columns(
        df.filter(f"size({array_column}) > 1"),
        _row=f"explode(sequence(0, {last_tile_index}))",
    )
    tiles = with_columns(
        with_columns(tile_rows, _column=f"explode(sequence(_row, {last_tile_index}))"),
        _firsts=f"slice({array_column}, _row * {tile_size} + 1, {tile_size})",
        _seconds=f"slice({array_column}, _column * {tile_size} + 1, {tile_size})",
    ).drop(array_column, "_row", "_column")
    pairs = with_columns(
        with_columns(
            repartition_for_explode(tiles, *tiles.columns), first="explode(_firsts)"
        ),
        second="explode(_seconds)",
    )
    return pairs.filter("first < second").drop("_firsts", "_seconds")

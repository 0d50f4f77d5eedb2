"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut in two halves.  Each half has a
codebook of its own, so a vector lies in a cell of the grid that the two
codebooks span.  A search walks the cells by two sorted sequences, one per
half, of the least distance from the vector to a codeword's region, and ends
where the cells that follow hold too few near duplicates to matter for the
target recall.  Vectors of the visited cells are then compared exactly.  Equal
vectors are merged first and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.llm.components import component_labels
from gaslake.llm.copies import join_groups
from gaslake.session import new_work_path

# Vectors the codebooks are fitted to, or SAMPLE_PER_CODE for each codeword if that is more; every vector is indexed.
SAMPLE = 20_000
SAMPLE_PER_CODE = 16
# Vectors a cell holds on average; the codebooks grow with the data to keep it.
CELL_ROWS = 128
# Distances between vectors and codewords that are held at once.
DISTANCES = 4_000_000
# Members and visitors of a cell that one task compares at once.
BLOCK_ROWS = 2_000


def in_parts(rows: np.ndarray, size: int) -> list[np.ndarray]:
    """The rows in parts whose distances to ``size`` codewords fit in memory."""
    step = max(1, DISTANCES // size)
    return [rows[i:i + step] for i in range(0, len(rows), step)]


def codebook(rows: np.ndarray, size: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Codewords by k-means; an empty codeword restarts at a random row."""
    rng = np.random.default_rng(seed)
    codes = rows[rng.choice(len(rows), size, replace=len(rows) < size)]
    for _ in range(rounds):
        near = np.concatenate([
            (part @ codes.T - (codes ** 2).sum(1) / 2).argmax(1) for part in in_parts(rows, size)])
        n = np.bincount(near, minlength=size)
        sums = np.stack([np.bincount(near, rows[:, d], size) for d in range(rows.shape[1])], 1)
        codes = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], rows[rng.integers(len(rows), size=size)])
    return codes


def region_distances(rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own codeword, and a lower bound of its squared distance to every codeword's region.

    A point that is nearer to codeword i than to the row's own codeword lies
    beyond the plane half-way between the two.
    """
    far = (rows ** 2).sum(1)[:, None] - 2 * rows @ codes.T + (codes ** 2).sum(1)
    own = far.argmin(1)
    norms = (codes ** 2).sum(1)
    apart = np.sqrt(np.maximum(norms[own][:, None] - 2 * codes[own] @ codes.T + norms, 0))
    excess = far - far.min(1, keepdims=True)
    return own, np.where(apart > 1e-6, excess / np.maximum(2 * apart, 1e-6), 0) ** 2


def search_reach(cosine: float, recall: float, width: int) -> float:
    """Squared distance up to which cells are visited.

    Two vectors at the threshold differ by a vector of known length.  If it
    points anywhere with equal chance, its squared parts along the two
    directions that lead into another cell are, together, exponential with
    mean 2 / ``width`` of the whole.  With a recall of 1 all of it counts.
    """
    whole = 2 * (1 - cosine)
    part = 1.0 if recall >= 1 else min(1.0, -2 * np.log(1 - recall) / width)
    return whole * part + 1e-9


def visited_cells(rows: np.ndarray, books: list[np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own cell of every row, and the (row, cell) pairs within squared distance ``reach``.

    Cells are numbered first codeword times codebook size plus second.
    """
    half, size = books[0].shape[1], len(books[0])
    own1, first = region_distances(rows[:, :half], books[0])
    own2, second = region_distances(rows[:, half:], books[1])
    order1, order2 = first.argsort(1), second.argsort(1)
    first, second = np.take_along_axis(first, order1, 1), np.take_along_axis(second, order2, 1)
    at, cells = [], []
    for step in range(size):
        going = np.flatnonzero(first[:, step] <= reach)
        if not len(going):
            break
        row, place = np.nonzero(second[going] <= reach - first[going, step, None])
        row = going[row]
        at.append(row)
        cells.append(order1[row, step] * size + order2[row, place])
    return own1 * size + own2, np.concatenate(at), np.concatenate(cells)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes with links a-b, the smallest node each can reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def near_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has vec_id, embedding and label.  Returns (vec_id, n_links,
    component_id, kept): how many other vectors are linked directly, the
    smallest vec_id reachable over links, and whether that is the vector
    itself.  Vectors that are null, empty or zero, or that hold a null or
    non-finite component, and vectors without a label or an id, link with
    nothing, nor do vectors of different lengths.  A vector that is repeated
    with its id counts as one and gets a row each time; different vectors that
    share an id are separate vectors.  An empty table gives an empty result.
    Other columns are ignored.

    ``recall`` is the share of links at the threshold that the search expects
    to find; closer vectors are found more surely, equal ones always.  With 1,
    a cell is left out only if no vector in it can be near enough.  A crowded
    cell is compared in blocks, each a task's work.
    """
    spark = vectors.sparkSession
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vector = F.col("embedding").cast("array<double>")
    # Two hashes of 64 bits name a vector, its label included.
    same = [F.xxhash64(F.lit(i), F.col("label").cast("string"), vector).alias(f"copy_{i}") for i in (1, 2)]
    key = ["copy_1", "copy_2"]
    rows = vectors.where(usable).select("vec_id", *same)
    alone = vectors.where(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    # One node per different vector.  Both groupings share a key, so vectors are shuffled once.
    ids = rows.distinct().groupBy(*key).agg(F.min("vec_id").cast("long").alias("least"), F.count(F.lit(1)).alias("copies"))
    path = new_work_path(spark, "vector-nodes")
    vectors.where(usable).select(F.col("label").cast("string").alias("label"), vector.alias("vector"), *same).groupBy(
        *key).agg(F.any_value("label").alias("label"), F.any_value("vector").alias("vector"),
                  F.count(F.lit(1)).alias("n_rows")).join(ids, key).withColumn(
        "node", F.monotonically_increasing_id()).write.parquet(path)
    nodes = spark.read.parquet(path)
    widths = nodes.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "width").first()
    if widths is None:
        return alone.withColumn("kept", F.lit(True))
    most = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    size = int(max(2, (most / CELL_ROWS) ** 0.5))
    sample = nodes.where(F.size("vector") == widths["width"]).orderBy(F.xxhash64("least"), "least").limit(
        max(SAMPLE, SAMPLE_PER_CODE * size))
    points = _matrix(pa.chunked_array(sample.select("vector").toArrow().column(0).chunks).combine_chunks())
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    half = widths["width"] // 2
    books = spark.sparkContext.broadcast([codebook(points[:, :half], size), codebook(points[:, half:], size)])
    width, reach = widths["width"], search_reach(cosine, recall, widths["width"])
    columns = ["node", "least", "copies", "label", "vector"]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                for at in in_parts(np.flatnonzero(lengths == length), size):
                    part = batch.take(pa.array(at))
                    if length == width:
                        matrix = _matrix(part.column("vector"))
                        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                        own, row, cell = visited_cells(matrix, books.value, reach)
                        # A pair of cells is searched from the lower one only.
                        use = cell >= own[row]
                        row, cell, home = row[use], cell[use], cell[use] == own[row[use]]
                    else:
                        # Vectors of another length have no codebook: they share one cell below all others.
                        row, cell, home = np.arange(len(part)), np.full(len(part), -length), np.ones(len(part), bool)
                    found = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*found.columns, pa.array(cell.astype(np.int64)), pa.array(home)], [*columns, "cell", "home"])

    path = new_work_path(spark, "vector-cells")
    nodes.select(*columns).mapInArrow(
        visits, "node long, least long, copies long, label string, vector array<double>, cell long, home boolean"
    ).write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("homes"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("guests"))
    placed = placed.join(sizes.where("homes > 0"), ["label", "cell"])
    spot = F.xxhash64("node")
    kept = ["node", "least", "copies", "vector"]
    members = placed.where("home").select(
        "label", "cell", F.pmod(spot, "homes").alias("row"), F.explode(F.expr("sequence(0L, guests - 1)")).alias("col"),
        *kept, F.lit(0).alias("part"))
    guests = placed.select(
        "label", "cell", F.explode(F.expr("sequence(0L, homes - 1)")).alias("row"), F.pmod(spot, "guests").alias("col"),
        *kept, F.when(F.col("home"), 1).otherwise(2).alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        node, least, copies, part = (table.column(c).to_numpy() for c in ("node", "least", "copies", "part"))
        matrix = _matrix(table.column("vector").combine_chunks())
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        member, guest = np.flatnonzero(part == 0), np.flatnonzero(part > 0)
        near = matrix[guest] @ matrix[member].T >= cosine
        # Vectors at home in the cell meet twice, so each such pair counts from its larger number.
        near &= (part[guest] == 2)[:, None] | (node[guest][:, None] > node[member][None, :])
        a, b = np.nonzero(near)
        a, b = guest[a], member[b]
        # Nodes are ordered by their smallest id, so the first of a component has the smallest of all.
        order = np.lexsort((node, least))
        new = np.r_[True, np.diff(node[order]) != 0]
        first, place = order[new], np.empty(len(node), np.int64)
        place[order] = np.cumsum(new) - 1
        a_place, b_place = place[a], place[b]
        n = np.bincount(a_place, copies[b], len(first)) + np.bincount(b_place, copies[a], len(first))
        root, linked = first[local_roots(len(first), a_place, b_place)], n > 0
        return pa.table({
            "least": least[first][linked], "node": node[first][linked], "n": n[linked].astype(np.int64),
            "root_least": least[root][linked], "root": node[root][linked]})

    path = new_work_path(spark, "vector-links")
    members.unionByName(guests).groupBy("label", "cell", "row", "col").applyInArrow(
        compare, "least long, node long, n long, root_least long, root long").write.parquet(path)
    links = spark.read.parquet(path)
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    groups = component_labels(links.select(
        F.struct("least", "node").alias("a"), F.struct(F.col("root_least").alias("least"), F.col("root").alias("node")).alias("b"),
    ), "vector-groups").select("id.node", F.col("component.least").alias("component_id"))
    found = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        *key, "n_rows", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id"))
    total = nodes.agg(F.sum("n_rows")).first()[0]
    return join_groups(rows, found, key, "n_rows", total).select("vec_id", "n_links", "component_id").unionByName(
        alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Near-duplicate texts: an exact Jaccard join on word shingles.

Texts are linked if their sets of five-word shingles have a Jaccard similarity of
0.75 or more. Such a text has three quarters of its shingles in common with the
other one alone, hence also with any group of texts that holds it. The join
therefore looks at groups, and at their members only where that bound allows a
link:

1. *Screen.* Texts with equal sets form a class. Shingles are dealt to buckets by
   their hash, and each class learns how many of its shingles any other class
   has. Those with less than three quarters can't be linked with anything, which
   settles nearly all texts.
2. *Groups.* The other classes are partitioned by similarity: those that share one
   of their smallest hashes are compared, a limited number at a time, and linked
   classes form a group.
3. *Matrix.* Similar groups lie together in parts. Each part keeps the union of its
   shingles, as a sparse matrix of shingles and members. A class looks up its rarest
   shingles in the unions: so many that any overlap of three quarters must contain an
   eighth of the class's shingles among them.
4. *Open.* Only parts where it finds that many, and whose union covers three
   quarters of the class, are opened. One product of the class and the matrix gives
   its overlap with all members. Links are kept between groups, and only those that
   join groups which the part hasn't joined yet, as more wouldn't change the result.

No step lists the pairs within a group, and no text or shingle is dropped, however
frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestrel.llm.batches import text_slices, unused_name
from nestrel.operators.graph import connected_components
from nestrel.workspace import new_run_folder

WORDS = 5
#: Linked if ``100 * intersection >= LEAST_PERCENT * union``.
LEAST_PERCENT = 75
#: Text bytes that are cut into shingles at a time, which take more memory than the text.
SHINGLED_BYTES = 2 << 20
#: Shingles that a task of the screen deals at once, and the most that a bucket gets on average.
LOAD_SHINGLES, BUCKET_SHINGLES = 2_000_000, 1_000_000
#: Buckets that a task of the screen takes in turn, unless the cluster would have fewer than two tasks for each core.
TASK_BUCKETS = 16
#: Counts of shared shingles that a task adds up before it passes them on.
HELD_COUNTS = 1_000_000
#: Classes in a part, on average.
PART_CLASSES = 64
#: Rows of one or two numbers that are sent to every executor; a longer list is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: One in so many of a class's shingles must be found in a part before the part is opened.
PROBE_SHARE = 8
#: Links that a task holds at once while it looks for those that its components need.
LINKS_AT_ONCE = 500_000
#: Smallest hashes by which similar classes find each other.
MEETINGS = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Owners of shingles that several classes of a task have: they count as shared, but for nobody.
_WITNESSES = (0, 1)


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * _ODD
    return value ^ (value >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; one of all its words if it has fewer than a shingle."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    value = np.full(count, width, np.uint64)
    for k in range(width):
        value = _mix(value) + hashes[k : k + count]
    return np.unique(_mix(value))


def set_hash(found: np.ndarray) -> int:
    """A signed 64-bit hash of a set of shingles."""
    parts = np.array([len(found), found.sum(dtype=np.uint64), np.bitwise_xor.reduce(found, initial=0)], np.uint64)
    return xxhash.xxh3_64_intdigest(parts.tobytes()) - (1 << 63)


def linked(common: int | np.ndarray, one: int, other: int | np.ndarray) -> bool | np.ndarray:
    return 100 * common >= LEAST_PERCENT * (one + other - common)


def link_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row for each row of ``docs``.

    ``component_id`` is the smallest id that a row reaches over links, its own included; ``n_shingles`` is the size of
    its set. Null texts and texts without words have an empty set and no links. Rows with equal ids count as texts of
    their own; null ids are never the smallest unless all are null.
    """
    return _components(docs, doc_id, text).select(F.col("id").alias(doc_id), "n_shingles", "component_id")


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates: of all texts that are connected by links, the one with the smallest id stays.

    Texts without words all stay. Rows that are repeated with the same id and text count as duplicates.
    """
    found = _components(docs, doc_id, text).where("n_shingles > 0")
    # Ids first, null last; the text's hash decides between equal ids.
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = found.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.key").alias("key"))
    key, wordless = unused_name(docs, "_row_key"), ~F.coalesce(F.col(text), F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    keyed = docs.withColumn(key, F.xxhash64(F.col(doc_id), F.col(text)))
    kept = keyed.join(first.withColumnRenamed("key", key), key, "left_semi").where(~wordless).dropDuplicates([key])
    return kept.select(*docs.columns).unionByName(docs.where(wordless))


def _components(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``key, id, n_shingles, component, component_id``; ``component`` tells connected texts from others."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "shingle-join")
    rows = docs.select(
        F.xxhash64(F.col(doc_id), F.col(text)).alias("key"), F.col(doc_id).alias("id"), F.col(text).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_describe, f"key long, id {kind}, n_shingles long, class long").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    copies = texts.where("n_shingles > 0").groupBy("class", "key").agg(F.count("*").alias("rows"), F.min("n_shingles").alias("n"))
    classes = copies.groupBy("class").agg(F.min(F.struct("key", "rows", "n")).alias("first")).select("class", "first.*")

    total = texts.agg(F.sum("n_shingles")).first()[0] or 0
    shared = _shared_shingles(rows.select("text"), max(1, int(total / BUCKET_SHINGLES)).bit_length())
    open_classes = classes.join(shared, "class").where(F.lit(100) * F.col("shared") >= LEAST_PERCENT * F.col("n"))
    again = rows.select("key", "text").join(_stored(open_classes.select("key", "rows"), f"{folder}/open"), "key")
    again.mapInArrow(_sets, "class long, n long, found array<long>, rows long").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Rows repeated with the same id and text arrive here more than once. Only their sets need a shuffle.
    repeated = sets.where("rows > 1")
    if not repeated.isEmpty():
        sets = sets.where("rows = 1").unionByName(repeated.dropDuplicates(["class"]))

    edges = _edges(sets.drop("rows"), folder)
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    groups = connected_components(nodes, edges).select(F.col("id").alias("class"), F.col("component").alias("group"))
    # Texts without words have no class of their own and no component.
    joined = texts.join(groups, "class", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("group", "class"))
    )
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return joined.join(smallest, "component", "left").select(
        "key", "id", "n_shingles", "component", F.coalesce("smallest", "id").alias("component_id")
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path``, to be joined by broadcast if they turn out to be few."""
    rows.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches, size=SHINGLED_BYTES):
        found = [shingles(text) for text in texts]
        columns = [part.column("key"), part.column("id"), pa.array([len(x) for x in found], pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([set_hash(x) for x in found], pa.int64())], ["key", "id", "n_shingles", "class"]
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches, size=SHINGLED_BYTES):
        found = [shingles(text) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([set_hash(x) for x in found], pa.int64()),
                pa.array([len(x) for x in found], pa.int64()),
                pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                part.column("rows"),
            ],
            ["class", "n", "found", "rows"],
        )


def _shared_shingles(rows: DataFrame, bucket_bits: int) -> DataFrame:
    """``class, shared``: how many shingles of each class some other class has too.

    Equal hashes of different shingles can only raise the number, and so never lose a link.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for _, texts in text_slices(batches, size=SHINGLED_BYTES):
            for text in texts:
                found = shingles(text)
                name = set_hash(found)
                if len(found) and name not in held:
                    held[name] = found
                    size += len(found)
                if size >= LOAD_SHINGLES:
                    yield _dealt(held, bucket_bits)
                    held, size = {}, 0
        if held:
            yield _dealt(held, bucket_bits)

    # One row for each bucket and load of a task; its arrays are packed, which halves what is shuffled.
    loads = rows.mapInArrow(deal, "bucket int, shingles binary, owners binary, counted binary")
    # A class with many shared shingles comes out of every task, so there are no more tasks than it takes.
    buckets = 1 << bucket_bits
    tasks = min(buckets, max(2 * rows.sparkSession.sparkContext.defaultParallelism, buckets // TASK_BUCKETS))
    return loads.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _count_shared, "class long, shared long"
    ).groupBy("class").agg(F.sum("shared").alias("shared"))


def _dealt(held: dict[int, np.ndarray], bucket_bits: int) -> pa.RecordBatch:
    """The shingles of a load by bucket. Those that several of its classes have are counted here already."""
    # Several tasks of an executor do this at once, so places take 32 bits and arrays go as soon as they are used.
    names = np.array(list(held), np.int64)
    owner = np.repeat(np.arange(len(names), dtype=np.int32), [len(found) for found in held.values()])
    found = np.concatenate(list(held.values()))
    held.clear()
    order = np.argsort(found, kind="stable").astype(np.int32)
    found = found[order]
    repeated = np.zeros(len(found), bool)
    repeated[1:] = found[1:] == found[:-1]
    several = repeated.copy()
    several[:-1] |= repeated[1:]
    common = np.unique(found[repeated])
    counted = np.bincount(owner[order[several]], minlength=len(names))
    found, owner = found[~several], owner[order[~several]]
    del order, repeated, several

    # Sorted by shingle, so a bucket is a range; within it the order of owners packs well.
    starts = np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits)
    ranges = [zip(at, [*at[1:], len(x)], strict=True) for x in (found, common) for at in [np.searchsorted(x, starts).tolist()]]
    rows = []
    for (a, b), (c, d) in zip(*ranges, strict=True):
        order = np.argsort(owner[a:b], kind="stable")
        inside = np.concatenate([found[a:b][order], common[c:d], common[c:d]])
        names_of = np.concatenate([names[owner[a:b][order]], np.repeat(np.array(_WITNESSES, np.int64), d - c)])
        low = ((inside << np.uint64(bucket_bits)) >> np.uint64(32)).astype(np.uint32)
        rows.append((low.tobytes(), names_of.tobytes(), b""))
    del found, owner
    # What is counted already travels with the buckets, a share with each.
    for number, some in enumerate(np.array_split(np.flatnonzero(counted), len(rows))):
        pairs = np.stack([names[some], counted[some]], 1).astype(np.int64)
        rows[number] = (*rows[number][:2], pairs.tobytes())
    filled = [(number, *row) for number, row in enumerate(rows) if row[0] or row[2]]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*filled, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "shingles", "owners", "counted"])


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shared shingles bucket by bucket; rows of a bucket arrive one after the other.

    A class comes out once for all buckets of a task, or a few times where there are very many classes.
    """

    def counts(loads: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
        found = np.concatenate([np.frombuffer(load[0], np.uint32) for load in loads])
        owner = np.concatenate([np.frombuffer(load[1], np.int64) for load in loads])
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])) if len(found) else np.zeros(0, bool)
        found, owner = found[new], owner[new]  # a class whose copies are in several loads counts once
        same = found[1:] == found[:-1]
        shared = np.append(same, False) | np.append(False, same) if len(found) else new
        names, times = np.unique(owner[shared & ~np.isin(owner, _WITNESSES)], return_counts=True)
        before = [np.frombuffer(load[2], np.int64).reshape(-1, 2) for load in loads]
        return _summed([np.stack([names, times], 1), *before])

    def batch_of(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, k]) for k in range(2)], ["class", "shared"])

    bucket, loads, held = None, [], np.zeros((0, 2), np.int64)
    for batch in batches:
        for place in range(batch.num_rows):  # one by one, as a batch can hold many loads
            row = tuple(batch.column(k)[place].as_py() for k in range(4))
            if row[0] != bucket and loads:
                held = _summed([held, counts(loads)])
                loads = []
                if len(held) >= HELD_COUNTS:
                    yield batch_of(held)
                    held = held[:0]
            bucket = row[0]
            loads.append(row[1:])
    if loads:
        held = _summed([held, counts(loads)])
    yield batch_of(held)


def _summed(pairs: list[np.ndarray]) -> np.ndarray:
    """Rows of a name and a number, added up by name."""
    every = np.concatenate(pairs)
    names, at = np.unique(every[:, 0], return_inverse=True)
    return np.stack([names, np.bincount(at, every[:, 1], len(names)).astype(np.int64)], 1)


def smallest_hash(found: str, turn: int) -> Column:
    """The smallest hash of a set of shingles; each ``turn`` hashes in another way.

    Two sets have the same one with a probability of their Jaccard similarity.
    """
    # The function takes one argument only: a second one would be each shingle's place in the array.
    return F.array_min(F.transform(found, lambda shingle: F.xxhash64(shingle, F.lit(turn))))


def _edges(sets: DataFrame, folder: str) -> DataFrame:
    """``src, dst``: links between classes, as many as their components need.

    A group of classes goes by its smallest one, so links between groups are links between classes too.
    """
    spark = sets.sparkSession
    # Groups: classes with the same smallest hash meet, a limited number at a time. In every turn they are dealt anew, so
    # that those of a large group are linked across the places where they meet.
    smallest = F.array(*(smallest_hash("found", turn) for turn in range(MEETINGS)))
    meetings = sets.select("class", F.posexplode(smallest).alias("turn", "smallest"))
    company = meetings.groupBy("turn", "smallest").agg(
        F.count("*").alias("guests"), F.min("class").alias("a"), F.max("class").alias("b")
    )
    # Two classes that are alone with each other need to meet once only.
    once = company.where("guests > 1").groupBy("a", "b", F.when(F.col("guests") > 2, F.struct("turn", "smallest")))
    company = once.agg(F.min(F.struct("turn", "smallest", "guests")).alias("kept")).select("kept.*")
    place = F.pmod(F.xxhash64("class", "turn"), F.ceil(F.col("guests") / PART_CLASSES))
    visits = meetings.join(company, ["turn", "smallest"]).select("class", F.xxhash64("turn", "smallest", place).alias("place"))
    met = sets.select("class", "found").join(_stored(visits, f"{folder}/visits"), "class")
    met = met.repartition("place").sortWithinPartitions("place")
    met.mapInArrow(_met, "src long, dst long").write.parquet(f"{folder}/first-links")
    links = fewest_links(spark.read.parquet(f"{folder}/first-links"))
    grouped = connected_components(sets.select(F.col("class").alias("id")), links)

    # Parts: groups with the same smallest hash lie together, cut so that no part holds more than a task can open.
    first = _stored(meetings.where("turn = 0").select(F.col("class").alias("id"), "smallest"), f"{folder}/smallest")
    families = grouped.join(first, "id").groupBy("component").agg(
        F.min("smallest").alias("family"), F.log2(F.count("*")).cast("long").alias("scale")
    )
    families = grouped.join(families, "component")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / PART_CLASSES).cast("int").alias("parts"))
    # Groups in an order by size. Of two groups, the classes of the lower one ask for the parts of the other, so a large
    # group doesn't ask for all that is somewhat like it.
    order = F.shiftleft("scale", 57).bitwiseOR(F.col("component").bitwiseAND((1 << 57) - 1))
    placed = families.join(sizes, "family").select(
        F.col("id").alias("class"),
        F.col("component").alias("group"),
        order.alias("order"),
        F.xxhash64("family", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("part"),
    )
    sets.join(_stored(placed, f"{folder}/placed"), "class").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Matrix: the shingles of each part's union. Only those that several groups have can tell of a link between groups.
    held = members.select("class", "group", "order", "part", F.explode("found").alias("shingle"))
    spread = held.groupBy("shingle").agg(F.count("*").alias("spread"), F.min("group").alias("a"), F.max("group").alias("b"))
    spread = _stored(spread.where("a != b").select("shingle", "spread"), f"{folder}/spread")
    # What else is known of a class joins its shingles after they were shuffled.
    known = _stored(members.select("class", "order", "n"), f"{folder}/known")
    # Shingles that no other group has come first in the order, so they are left out by number only.
    rank = F.row_number().over(Window.partitionBy("class").orderBy("spread", "shingle")).alias("rank")
    count = F.count("*").over(Window.partitionBy("class")).alias("count")
    wanted = held.select("class", "shingle").join(spread, "shingle").select("class", "shingle", rank, count).join(known, "class")
    # An overlap of three quarters leaves out n - needed shingles, so at least `hits` of these probes are in it.
    hits = F.ceil(F.col("n") / PROBE_SHARE)
    probes = F.col("n") - F.ceil(F.col("n") * LEAST_PERCENT / 100) + hits
    left = (probes - F.col("n") + F.col("count") - F.col("rank")).alias("left")
    rare = wanted.select("class", "order", "shingle", hits.alias("hits"), left)
    rare.where("left >= 0").drop("left").write.parquet(f"{folder}/probes")
    rare = spark.read.parquet(f"{folder}/probes")
    probed = _stored(rare.select("shingle").distinct(), f"{folder}/probed")
    cells = held.select("part", "shingle", F.col("order").alias("highest")).join(probed, "shingle", "left_semi")
    cells = cells.groupBy("part", "shingle").agg(F.max("highest").alias("highest"))
    reached = rare.join(cells, "shingle").where("order < highest")
    queries = reached.groupBy("class", "part").agg(F.count("*").alias("found"), F.first("hits").alias("hits"))
    queries = _stored(queries.where("found >= hits").select("class", "part"), f"{folder}/queries")

    # Open: a part's members come first, then the classes that ask for them.
    asked = members.drop("part").join(queries, "class").select("part", F.lit(1).alias("asks"), "group", "found")
    wanted_parts = _stored(queries.select("part").distinct(), f"{folder}/parts")
    needed = members.join(wanted_parts, "part", "left_semi")
    needed = needed.select("part", F.lit(0).alias("asks"), "group", "found")
    meeting = needed.unionByName(asked).repartition("part").sortWithinPartitions("part", "asks")
    meeting.mapInArrow(_opened, "src long, dst long").write.parquet(f"{folder}/further-links")
    return fewest_links(links.unionByName(spark.read.parquet(f"{folder}/further-links")))


def fewest_links(edges: DataFrame) -> DataFrame:
    """``src, dst``: links that connect the same classes as ``edges`` do.

    Where many classes are linked with many others, most links only join what is joined already. Each task keeps one
    link for every class of a component that it sees but the first, so their number follows that of the classes.
    """
    tasks = max(1, -(-edges.count() // LINKS_AT_ONCE))
    return edges.select("src", "dst").repartition(tasks).mapInArrow(_forest, "src long, dst long")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    above: dict[int, int] = {}

    def root(name: int) -> int:
        while (upper := above.setdefault(name, name)) != name:
            above[name] = name = above[upper]
        return name

    for batch in batches:
        for one, other in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
            low, high = sorted((root(one), root(other)))
            above[high] = low
    yield _edge_batch([(name, root(name)) for name in above if above[name] != name])


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    return [np.asarray(value.values) for value in column]


def _edge_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], ["src", "dst"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of each place, whose rows arrive one after the other."""

    def links() -> pa.RecordBatch:
        part = _Part(members)
        return _edge_batch([(name, other) for name, mine in members for other in part.links(name, mine)])

    at, members = None, []
    for batch in batches:
        names = [batch.column(name).to_pylist() for name in ("place", "class")]
        for place, name, mine in zip(*names, _arrays(batch.column("found")), strict=True):
            if place != at and members:
                yield links()
                members = []
            at = place
            members.append((name, mine.copy()))
    if members:
        yield links()


class _Part:
    """The members of a part as a sparse matrix: for each shingle of their union, who has it."""

    def __init__(self, members: list[tuple[int, np.ndarray]]) -> None:
        self.groups = np.array([group for group, _ in members], np.int64)
        self.sizes = np.array([len(found) for _, found in members])
        every = np.concatenate([found for _, found in members])
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, starts = np.unique(every[order], return_index=True)
        self.bounds = np.append(starts, len(every))
        self.joined: dict[int, int] = {}

    def root(self, group: int) -> int:
        """The group that stands for all that were joined with ``group``."""
        while (above := self.joined.get(group, group)) != group:
            self.joined[group] = self.joined.get(above, above)
            group = above
        return group

    def links(self, group: int, mine: np.ndarray) -> list[int]:
        """The groups that the set ``mine`` links with its own ``group``, without those joined with it before."""
        at = np.minimum(np.searchsorted(self.union, mine), len(self.union) - 1)
        at = at[self.union[at] == mine]
        if 100 * len(at) < LEAST_PERCENT * len(mine):
            return []
        counts = self.bounds[at + 1] - self.bounds[at]
        cells = np.arange(counts.sum()) + np.repeat(self.bounds[at] - np.cumsum(counts) + counts, counts)
        common = np.bincount(self.owners[cells], minlength=len(self.groups))
        near = np.unique(self.groups[linked(common, len(mine), self.sizes)])
        new = []
        for other in near.tolist():
            one, two = self.root(group), self.root(other)
            if one != two:
                self.joined[two] = one
                new.append(other)
        return new


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, members, part = None, [], None
    for batch in batches:
        found = []
        names = [batch.column(name).to_pylist() for name in ("part", "asks", "group")]
        for number, asks, group, mine in zip(*names, _arrays(batch.column("found")), strict=True):
            if number != at:
                at, members, part = number, [], None
            if asks:
                part = part or _Part(members)
                found += [(group, other) for other in part.links(group, mine)]
            else:
                members.append((group, mine.copy()))
        yield _edge_batch(found)

"""A trie of conversations that begin alike: which openings are shared, and what sharing them saves.

A model that serves or trains on conversations can keep the state of a common opening and read it
once. Every task puts its conversations into a z-fast trie: compacted nodes hashed at their
two-fattest depth, so that a conversation finds the node where it leaves the trie by binary search
over its depth. Expanded edges of all tasks are then merged by Spark, so that an opening shared by very many
conversations costs one partial row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from clickpulse.llm.components import stored

#: Key of the textless root.
ROOT = bytes(16)
#: A task hands on its trie and begins a new one when its edges hold this many turns.
TRIE_TURNS = 200_000
#: Conversation ids that are joined to one piece of text before they are digested.
PIECE_IDS = 65_536

PATHS = "conv_id bigint, keys array<binary>, sizes array<bigint>"
NODES = "key binary, parent binary, depth bigint, size bigint, n_convs bigint, n_ends bigint, conv_id bigint"


def fattest(a: int, b: int) -> int:
    """The number in (a, b] that is divisible by the largest power of two."""
    return b & (-1 << (a ^ b).bit_length() - 1)


class Node:
    """A compacted node: the turns on the edge to it, from depth ``begin`` on, and the conversations that end there."""

    __slots__ = ("begin", "keys", "sizes", "above", "count", "ends", "least")

    def __init__(self, begin: int, keys: list[bytes], sizes: list[int], above: Node | None):
        self.begin, self.keys, self.sizes, self.above = begin, keys, sizes, above
        self.count, self.ends, self.least = 0, 0, None

    @property
    def depth(self) -> int:
        return self.begin + len(self.keys)

    def handle(self) -> bytes:
        return self.keys[fattest(self.begin, self.depth) - self.begin - 1]


class ZFastTrie:
    """Conversations as paths of turn keys; a key stands for all turns up to its own."""

    def __init__(self):
        self.root = Node(0, [], [], None)
        self.nodes: dict[bytes, Node] = {}  # by the key at their two-fattest depth
        self.edges: dict[bytes, Node] = {}  # by the first key of their edge
        self.turns = 0

    def exit_node(self, keys: list[bytes]) -> tuple[Node, int]:
        """The node at which, or on whose edge, a path leaves the trie, and the depth where it does."""
        node, edge, low, high = self.root, None, 0, len(keys)
        while low < high and edge is None:
            middle = fattest(low, high)
            found = self.nodes.get(keys[middle - 1])
            if found is None:
                high = middle - 1
            elif found.depth <= len(keys) and found.keys[-1] == keys[found.depth - 1]:
                node, low = found, found.depth
            else:
                edge = found  # the path leaves on this edge, below its handle
        if edge is None and node.depth < len(keys):
            edge = self.edges.get(keys[node.depth])
        if edge is None:
            return node, node.depth
        low, high = edge.begin + 1, min(edge.depth, len(keys))
        while low < high:
            middle = (low + high + 1) // 2
            if edge.keys[middle - edge.begin - 1] == keys[middle - 1]:
                low = middle
            else:
                high = middle - 1
        return edge, low

    def put(self, node: Node) -> None:
        self.nodes[node.handle()] = self.edges[node.keys[0]] = node

    def add(self, conversation: int, keys: list[bytes], sizes: list[int]) -> None:
        node, depth = self.exit_node(keys)
        if depth < node.depth:
            del self.nodes[node.handle()]
            cut = depth - node.begin
            upper = Node(node.begin, node.keys[:cut], node.sizes[:cut], node.above)
            node.begin, node.keys, node.sizes, node.above = depth, node.keys[cut:], node.sizes[cut:], upper
            self.put(upper)
            self.put(node)
            node = upper
        if depth < len(keys):
            node = Node(depth, keys[depth:], sizes[depth:], node)
            self.put(node)
            self.turns += len(keys) - depth
        node.ends += 1
        node.least = conversation if node.least is None else min(node.least, conversation)

    def expand(self) -> Iterator[tuple]:
        """One row of ``NODES`` for every turn on every edge, and one for the root."""
        for node in sorted(self.nodes.values(), key=lambda n: -n.depth) + [self.root]:
            node.count += node.ends
            above = node.above
            if above is not None:
                above.count += node.count
                above.least = node.least if above.least is None else min(above.least, node.least)
            before = above.keys[-1] if above is not None and above.keys else ROOT
            for i, (key, size) in enumerate(zip(node.keys, node.sizes)):
                yield key, before, node.begin + i + 1, size, node.count, node.ends if i + 1 == len(node.keys) else 0, node.least
                before = key
        if self.root.count:
            yield ROOT, None, 0, 0, self.root.count, self.root.ends, self.root.least


def batches_of(rows: Iterable[tuple], ddl: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in ddl.split(", ")]
    types = {"bigint": pa.int64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary()), "array<bigint>": pa.list_(pa.int64())}
    kinds = [types[c.split()[1]] for c in ddl.split(", ")]
    held = []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names=names)

    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield batch()
            held = []
    if held:
        yield batch()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as the keys of its openings, one per turn, and the turns' lengths in characters.

    Only digests of turns are sorted and sent, not their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.char_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL")

    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, keys, sizes = None, [], []
        for batch in batches:
            for conv_id, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
                if conv_id != conversation:
                    if conversation is not None:
                        yield conversation, keys, sizes
                    conversation, keys, sizes = conv_id, [], []
                if turn is not None:
                    keys.append(hashlib.blake2b((keys[-1] if keys else ROOT) + turn, digest_size=16).digest())
                    sizes.append(size)
        if conversation is not None:
            yield conversation, keys, sizes

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
            .mapInArrow(lambda batches: batches_of(paths(batches), PATHS, 500), PATHS))


def merged_nodes(paths: DataFrame) -> DataFrame:
    """The trie of all conversations, one row of ``NODES`` per opening."""
    def tries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        trie = ZFastTrie()
        for batch in batches:
            for path in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "sizes"))):
                trie.add(*path)
                if trie.turns >= TRIE_TURNS:
                    yield from trie.expand()
                    trie = ZFastTrie()
        yield from trie.expand()

    parts = paths.mapInArrow(lambda batches: batches_of(tries(batches), NODES), NODES)
    return parts.groupBy("key").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("size").alias("size"),
                                    F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("conv_id").alias("conv_id"))


def digests_of_ends(paths: DataFrame) -> DataFrame:
    """Per opening that is a whole conversation: SHA-256 of the ids of these, in order.

    Ids are joined in pieces of bounded size first, and the pieces pass through the digest one by one.
    """
    ends = paths.select(F.when(F.size("keys") > 0, F.element_at("keys", -1)).otherwise(F.lit(ROOT)).alias("key"), "conv_id",
                        F.floor(F.col("conv_id") / PIECE_IDS).alias("piece"))
    pieces = ends.groupBy("key", "piece").agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        last, digest = None, None
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    yield last, digest.digest()
                last, digest = key, hashlib.sha256(ids.encode())
        if last is not None:
            yield last, digest.digest()

    return pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids").mapInArrow(
        lambda batches: batches_of(digests(batches), "key binary, ends binary"), "key binary, ends binary")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal numbers by content. A null role or text is
    empty, rows without a conversation id are left out, and other columns are ignored. Ids in
    ``conversations`` count as well if they have no turns. An empty table has no openings.

    An opening is named by the smallest id of its conversations and its depth. ``saved_tokens`` is
    how many characters need not be read again when this opening and all that continue it are
    kept: each turn counts once less than it has conversations. ``ends_sha256`` digests the ids of
    the conversations that are exactly this opening.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    # The openings named by one conversation are the deepest of its path. Sums over subtrees follow
    # these chains from below; each chain's total is then added to the openings above it.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = stored(merged_nodes(paths).select(
        "key", "parent", "depth", "conv_id", "n_convs",
        F.sum(F.expr("(n_convs - 1) * size")).over(upwards).alias("saved"),
        F.first(F.expr("cast(n_convs = n_ends AS bigint)")).over(upwards).alias("n_leaves"),
        F.when(F.row_number().over(upwards) > 1, 1).otherwise(0).alias("n_children"),
        F.lead("depth").over(upwards).isNull().alias("top")), "openings")
    tops = nodes.where("top AND depth > 0")
    above = (paths.select("conv_id", "keys").join(tops.select("conv_id", "depth", "saved", "n_leaves"), "conv_id")
             .select("depth", "saved", "n_leaves", F.posexplode(F.expr(f"concat(array(X'{ROOT.hex()}'), slice(keys, 1, cast(depth - 1 AS int)))")).alias("at", "key"))
             .groupBy("key").agg(F.sum("saved").alias("saved_below"), F.sum("n_leaves").alias("leaves_below"),
                                 F.sum((F.col("at") == F.col("depth") - 1).cast("long")).alias("children_below")))
    parents = tops.select("key", "parent").join(nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")), "parent").select("key", "above")
    zero = lambda column: F.coalesce(column, F.lit(0))
    return (nodes.join(above, "key", "left").join(parents, "key", "left").join(digests_of_ends(paths), "key", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("n_children") + zero("children_below")).alias("n_children"), (F.col("n_leaves") + zero("leaves_below")).alias("n_leaves"),
        (F.col("saved") + zero("saved_below")).alias("saved_tokens"),
        F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(b""), 256)).alias("ends_sha256")))

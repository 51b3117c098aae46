"""Compress vectors to a short code for each part, with codebooks fitted over metric trees.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook. Fitting a codebook means assigning all
parts to their nearest entries again and again. To make that cheap, the parts of
every few thousand vectors are put into a tree of balls once. Each ball holds the
number and the sum of its members. On its way down, a list of entries loses those
that cannot be nearest to anything in the ball; a ball left with one entry goes
to it as a whole, without a look at its members.

The trees are built from the middle (Moore's anchors hierarchy, 2000): points far
from each other become anchors and own what is nearest to them, anchors are then
joined upwards, and their members divided downwards in the same way.

All components are integers, so sums are exact and results don't depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recline.session import run_dir

CHUNK = 4096  # vectors in a tree
LEAF = 24  # members up to which a ball isn't divided
LIMIT = 1 << 28  # scaled components beyond it count as this, so that squared distances fit in 64 bits


# ---------------------------------------------------------------- trees of balls

def _squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.einsum("...d,...d->...", gap, gap)


def choose_anchors(points: np.ndarray, number: int) -> list[np.ndarray]:
    """Divide the points among up to ``number`` anchors, each owning what is nearest to it.

    The next anchor is always the point farthest from its owner. It can only win
    points that are more than half as far from their owner as the two anchors
    from each other; the others are not looked at. Equal points stay together.
    """
    centres = [0]
    owner = np.zeros(len(points), np.int64)
    far = np.sqrt(_squares(points, points[0]))
    while len(centres) < number:
        new = int(far.argmax())
        if far[new] == 0:
            break
        apart = np.sqrt(_squares(points[centres], points[new]))
        open_to = np.flatnonzero(2 * far >= apart[owner])
        near = np.sqrt(_squares(points[open_to], points[new]))
        won = near < far[open_to]
        owner[open_to[won]] = len(centres)
        far[open_to[won]] = near[won]
        centres.append(new)
    order = np.argsort(owner, kind="stable")
    return [part for part in np.split(order, np.cumsum(np.bincount(owner))[:-1]) if len(part)]


def ball_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points, and balls ``start, end, left, right`` over it, parents before children.

    The balls' members lie next to each other in that order; leaves have -1 as children.
    """
    def grow(members: np.ndarray):
        """A nested tree of the members: an array of them, or a pair of trees."""
        parts = choose_anchors(points[members], max(2, int(len(members) ** 0.5))) if len(members) > LEAF else []
        if len(parts) < 2:
            return members
        trees = [grow(members[part]) for part in parts]
        centres = np.array([points[members[part]].mean(axis=0) for part in parts])
        radii = np.array([_squares(points[members[part]], c).max() ** 0.5 for part, c in zip(parts, centres)])
        weights = np.array([len(part) for part in parts], float)
        # Join the two balls that fit into the smallest one, until a single ball is left.
        size = np.sqrt(_squares(centres[:, None], centres)) + radii[:, None] + radii
        np.fill_diagonal(size, np.inf)
        for _ in range(len(parts) - 1):
            a, b = divmod(int(size.argmin()), len(parts))
            trees[a], trees[b] = (trees[a], trees[b]), None
            radii[a] = size[a, b] / 2
            centres[a] = (weights[a] * centres[a] + weights[b] * centres[b]) / (weights[a] + weights[b])
            weights[a] += weights[b]
            size[b], size[:, b] = np.inf, np.inf
            joined = np.sqrt(_squares(centres, centres[a])) + radii + radii[a]
            joined[~np.isfinite(size[a])] = np.inf
            size[a], size[:, a] = joined, joined
        return next(t for t in trees if t is not None)

    order, balls, place = [], [], 0
    waiting = [(grow(np.arange(len(points))), -1, 0)]
    while waiting:
        tree, parent, side = waiting.pop()
        here = len(balls)
        balls.append([place, place, -1, -1])
        if parent >= 0:
            balls[parent][2 + side] = here
        if isinstance(tree, tuple):
            waiting += [(tree[1], here, 1), (tree[0], here, 0)]
        else:
            order.append(tree)
            place += len(tree)
            balls[here][1] = place
    table = np.array(balls, np.int64)
    for ball in table[::-1]:  # children come after their parents
        if ball[2] >= 0:
            ball[1] = table[ball[3]][1]
    return np.concatenate(order), table


@dataclass
class Balls:
    """A tree over the parts at one position: the members in tree order and each ball's cached figures."""

    order: np.ndarray
    points: np.ndarray
    balls: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> Balls:
        order, balls = ball_tree(points.astype(np.float64))
        points = points[order]
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
        sums = running[balls[:, 1]] - running[balls[:, 0]]
        centres = sums / (balls[:, 1] - balls[:, 0])[:, None]
        radii = np.array([_squares(points[a:b], c).max() ** 0.5 for (a, b), c in zip(balls[:, :2], centres)])
        return Balls(order, points, balls, sums, radii)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entries, ties to the lower number.

        Returns the balls owned by a single entry with that entry, and the
        places of the other members with theirs.
        """
        apart = np.sqrt(_squares(entries[:, None].astype(np.float64), entries))
        level, open_ = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        owned, owners, leaves, lists = [], [], [], []
        while len(level):
            ball = self.balls[level]
            centres = self.sums[level] / (ball[:, 1] - ball[:, 0])[:, None]
            square = np.where(open_, _squares(centres[:, None], entries), np.inf)
            best = square.argmin(axis=1)
            least = square[np.arange(len(level)), best][:, None]
            # An entry is out once the whole ball lies on the best one's side of the plane between them.
            reach = 2 * self.radii[level][:, None] * apart[best]
            open_ &= ~(np.where(open_, square, 0) - least > reach + 1e-9 * (np.where(open_, square, 0) + least + reach))
            single = open_.sum(axis=1) == 1
            owned.append(level[single])
            owners.append(best[single])
            leaf = ~single & (ball[:, 2] < 0)
            leaves.append(level[leaf])
            lists.append(open_[leaf])
            down = ~single & ~leaf
            level, open_ = ball[down][:, 2:].T.reshape(-1), np.concatenate([open_[down]] * 2)
        leaves, lists = np.concatenate(leaves), np.concatenate(lists)
        sizes = self.balls[leaves, 1] - self.balls[leaves, 0]
        rows = np.repeat(self.balls[leaves, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        square = _squares(self.points[rows][:, None], entries)
        square[~np.repeat(lists, sizes, axis=0)] = np.iinfo(np.int64).max
        return np.concatenate(owned), np.concatenate(owners), rows, square.argmin(axis=1)

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sum of the parts nearest to it, followed by their number."""
        balls, owners, rows, nearest = self.assign(entries)
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(out[:, :-1], owners, self.sums[balls])
        np.add.at(out[:, -1], owners, self.balls[balls, 1] - self.balls[balls, 0])
        np.add.at(out[:, :-1], nearest, self.points[rows])
        np.add.at(out[:, -1], nearest, 1)
        return out

    def encode(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part in its original order the nearest entry and the squared distance."""
        balls, owners, rows, nearest = self.assign(entries)
        codes = np.empty(len(self.points), np.int64)
        codes[rows] = nearest
        for (start, end), entry in zip(self.balls[balls, :2], owners):
            codes[start:end] = entry
        out, errors = np.empty_like(codes), np.empty_like(codes)
        out[self.order], errors[self.order] = codes, _squares(self.points, entries[codes])
        return out, errors

    def to_bytes(self) -> bytes:
        with io.BytesIO() as out:
            np.savez(out, order=self.order.astype(np.int16), points=self.points.astype(np.int32),
                     balls=self.balls.astype(np.int16), sums=self.sums, radii=self.radii)
            return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> Balls:
        with np.load(io.BytesIO(data)) as stored:
            whole = {name: stored[name] for name in stored.files}
        return Balls(**{name: a.astype(np.int64) if a.dtype != np.float64 else a for name, a in whole.items()})


# ---------------------------------------------------------------- the job

def usable_vectors(rows: DataFrame, vector: str, ids: str, parts: int) -> tuple[DataFrame, int]:
    """Rows with a whole finite vector as long as that of the lowest id, and this length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    width = rows.agg(F.min_by(F.size(vector), ids)).first()[0] or 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    return rows.where(F.size(vector) == width), width


def vector_codes(rows: DataFrame, vector: str = "embedding", ids: str = "vec_id", group: str | None = "label",
                 parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Code every vector: ``<ids>, code, error, <group>_error, codebooks_sha256``.

    A component x counts as floor(``scale`` * x). Each position's codebook starts
    from the parts of the ``entries`` lowest ids and is refitted ``rounds`` times:
    parts go to the nearest entry (ties to the lower number), entries become their
    parts' mean, rounded down; an entry without parts stays. ``code`` has two hex
    digits for each part, ``error`` is the sum of its squared distances and
    ``<group>_error`` the sum over rows of the same group, nulls being one group.

    Rows without a vector, with null or non-finite components or with another
    length than the lowest id's are left out. Scaled components beyond 2^28 count
    as 2^28. Repeated ids keep their rows; fewer rows than entries give fewer
    entries; no rows give none.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "vector_codes")
    kept, width = usable_vectors(rows, vector, ids, parts)
    part = width // parts
    id_type = kept.schema[ids].dataType.simpleString()
    group_name = group or "group"
    taken = kept.select(F.col(ids).alias("id"), F.col(vector).alias("vector"),
                        (F.col(group).cast("string") if group else F.lit(None).cast("string")).alias("group"))

    def whole(vectors) -> np.ndarray:
        """Vectors as integers, cut into parts: an array of vectors x positions x components."""
        scaled = np.floor(np.stack(list(vectors)).astype(np.float64) * scale)
        return np.clip(scaled, -LIMIT, LIMIT).astype(np.int64).reshape(-1, parts, part)

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                rows = batch.iloc[start:start + CHUNK]
                points = whole(rows["vector"])
                yield pd.DataFrame({"ids": [rows["id"].tolist()], "groups": [rows["group"].tolist()],
                                    "trees": [[Balls.build(points[:, k]).to_bytes() for k in range(parts)]]})

    first = taken.orderBy("id", "vector").select("vector").limit(entries).toPandas()["vector"]
    if not len(first):
        return spark.createDataFrame([], f"{ids} {id_type}, code string, error long, {group_name}_error long, codebooks_sha256 string")
    books = whole(first).transpose(1, 0, 2)  # positions x entries x components
    taken.mapInPandas(plant, f"ids array<{id_type}>, groups array<string>, trees array<binary>").write.parquet(f"{path}/trees")
    planted = spark.read.parquet(f"{path}/trees")

    for _ in range(rounds):
        def add(batches: Iterator[pd.DataFrame], books: np.ndarray = books) -> Iterator[pd.DataFrame]:
            totals = np.zeros((*books.shape[:2], part + 1), np.int64)
            for batch in batches:
                for trees in batch["trees"]:
                    for k, tree in enumerate(trees):
                        totals[k] += Balls.from_bytes(tree).totals(books[k])
            yield pd.DataFrame({"place": np.arange(totals.size), "total": totals.reshape(-1)})

        # One number for each component of each entry, however many vectors there are.
        sums = planted.select("trees").mapInPandas(add, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
        totals = sums.toPandas().sort_values("place")["total"].to_numpy(np.int64).reshape(*books.shape[:2], part + 1)
        number = totals[..., -1:]
        books = np.where(number > 0, totals[..., :-1] // np.maximum(number, 1), books)

    def encode(batches: Iterator[pd.DataFrame], books: np.ndarray = books) -> Iterator[pd.DataFrame]:
        digits = np.array([f"{k:02x}" for k in range(books.shape[1])])
        for batch in batches:
            for row in batch.itertuples(index=False):
                coded = [Balls.from_bytes(tree).encode(books[k]) for k, tree in enumerate(row.trees)]
                yield pd.DataFrame({"id": row.ids, "group": row.groups, "error": sum(errors for _, errors in coded),
                                    "code": ["".join(c) for c in zip(*(digits[codes] for codes, _ in coded))]})

    planted.mapInPandas(encode, f"id {id_type}, group string, error long, code string").write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    totals = codes.groupBy(F.col("group").alias("same")).agg(F.sum("error").alias("group_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("group").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(ids), "code", "error", F.col("group_error").alias(f"{group_name}_error"),
        F.lit(digest).alias("codebooks_sha256"))

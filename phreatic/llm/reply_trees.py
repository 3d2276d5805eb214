"""From trees of replies to conversations formatted for training, with built-in functions only.

A message has a ``conv_id`` that names its tree, a ``message_id`` and a ``parent_id`` within it, a ``role``, a
``text`` and a ``score``. Self-joins of the reply links follow every path from a leaf to its root. Each join
doubles the distance covered, so a depth of a thousand takes ten. They keep at most one row per message, with the sum
of the scores so far, however many paths share it. Only the best paths are spelled out, and only then are texts read.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phreatic.llm.chat_template import ChatTemplate
from phreatic.llm.columns import text_or_empty
from phreatic.operators.skew import skew_safe_join
from phreatic.session import configure
from phreatic.storage.scratch import releasing_shuffles, stage

TRAINED_ROLES = ("assistant",)

# An id that may be null is put in a struct, which joins like any other value.
_TREE_KEY_EXPR = "struct(conv_id) AS tree"
_CONTENT_EXPRS = ("string(role) AS role", "string(text) AS text")
_TOTAL_SCORE_TYPE = "decimal(34, 9)"
_PATH_COLUMNS = ("branch", "leaf", "path_score")


def format_reply_trees(
    messages: DataFrame,
    n_branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = TRAINED_ROLES,
) -> DataFrame:
    """The ``n_branches`` best root-to-leaf paths of each tree, each formatted as one conversation.

    A row has ``conv_id``, its rank ``branch`` from 1, ``leaf_id``, ``score``, the formatted ``text``, and
    ``loss_spans``: the UTF-8 byte offsets ``start`` and ``end`` (excluded) of each text of a trained role. A task
    gets only the chosen paths of a tree, which are the values it writes, and never the whole tree.

    A path's score is the mean of its messages' non-null scores. Paths without any rank last, and ties go to the
    longer path, then to the smaller leaf id. A message whose parent is null or missing is a root. One without a
    ``message_id``, or that only leads into a cycle, is on no path. Of rows with one ``message_id`` the least
    counts, by parent, score, role and text. Rows without a ``conv_id`` form one tree. A null role or text is
    empty, and a text may have any length. Other columns are ignored. No rows give no conversations.
    """
    # Scores are decimal, so that no sum depends on the order of the rows.
    link = ("parent_id AS parent", "try_cast(score AS decimal(24, 9)) AS score")
    rows = messages.filter("message_id IS NOT NULL").selectExpr(
        _TREE_KEY_EXPR, "message_id AS node", *link, *_CONTENT_EXPRS
    )

    def least(*columns: str) -> DataFrame:
        per_node = rows.groupBy("tree", "node").agg(
            F.min(F.struct(*columns)).alias("least")
        )
        return per_node.select("tree", "node", "least.*")

    places = _select_best_paths(least("parent", "score"), n_branches)
    chosen = least("parent", "score", "role", "text").join(
        places, ["tree", "node"], "left_semi"
    )
    return _format_paths(
        chosen.drop("parent", "score"), places, template, trained_roles
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = TRAINED_ROLES,
) -> DataFrame:
    """:func:`format_reply_trees` for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn replies to the one before it and scores 0, and ``leaf_id`` is the last turn. Every row is written,
    repeated or not. Rows of equal turn are ordered by role and text, and nulls come last in all three.
    """
    rows = turns.selectExpr(_TREE_KEY_EXPR, "struct(turn) AS node", *_CONTENT_EXPRS)
    previous = F.lag("node").over(
        Window.partitionBy("tree").orderBy(F.asc_nulls_last("node.turn"))
    )
    links = (
        rows.select("tree", "node")
        .distinct()
        .withColumns({"parent": previous, "score": F.lit(0)})
    )
    formatted = _format_paths(
        rows, _select_best_paths(links, n_branches=1), template, trained_roles
    )
    return formatted.withColumn("leaf_id", F.col("leaf_id.turn"))


def _select_best_paths(links: DataFrame, n_branches: int) -> DataFrame:
    """A row per ``node`` of each chosen path, with its ``place``: the path, and the ``steps`` up from its leaf."""
    with releasing_shuffles(configure(links.sparkSession)):
        nodes = stage(links, "replies")
        levels = _build_ancestor_levels(nodes)
        rooted = _select_resolved_nodes(levels)
        leaves = rooted.join(
            nodes.selectExpr("tree", "parent AS node").distinct(),
            ["tree", "node"],
            "left_anti",
        )
        ranks = ("try_divide(total, n_scored) AS path_score", "depth AS length")
        paths = leaves.selectExpr("tree", "node AS leaf", *ranks)
        best_first = Window.partitionBy("tree").orderBy(
            F.desc("path_score"), F.desc("length"), "leaf"
        )
        chosen = paths.withColumn("branch", F.row_number().over(best_first)).filter(
            F.col("branch") <= n_branches
        )
        chosen = stage(chosen.join(rooted.groupBy("tree").count(), "tree"), "chosen")

        # A path that is its whole tree is known already.
        chains = rooted.join(chosen.filter("length = count"), "tree").withColumn(
            "steps", F.expr("length - depth")
        )
        columns = ("tree", "node", F.struct(*_PATH_COLUMNS, "steps").alias("place"))
        branches = _expand_paths(chosen.filter("length < count"), levels)
        return stage(chains.select(*columns).union(branches.select(*columns)), "places")


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """For each stride 1, 2, 4 and so on, the nodes that are still under way, each with the one that far ``above`` it.

    That is null for a ``node`` which has now passed its root; one that leads into a cycle never does. ``total``,
    ``n_scored`` and ``depth`` sum up the messages on the way, the node itself included.
    """
    replies = nodes.join(
        nodes.selectExpr("tree", "node AS parent", "node AS above"),
        ["tree", "parent"],
        "left",
    )
    sums = (
        f"CAST(zeroifnull(score) AS {_TOTAL_SCORE_TYPE}) AS total",
        "bigint(score IS NOT NULL) AS n_scored",
        "1L AS depth",
    )
    levels = [stage(replies.selectExpr("tree", "node", "above", *sums), "climb")]
    largest_tree = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while (
        2 ** (len(levels) - 1) < largest_tree
        and not (climbing := levels[-1].dropna(subset="above")).isEmpty()
    ):
        onward = (
            _select_resolved_nodes(levels)
            .union(climbing)
            .selectExpr("tree", "node AS above", "struct(*) AS onward")
        )
        farther = climbing.join(onward, ["tree", "above"]).selectExpr(
            *(
                "tree",
                "node",
                "onward.above",
                f"CAST(total + onward.total AS {_TOTAL_SCORE_TYPE}) AS total",
            ),
            *(
                "n_scored + onward.n_scored AS n_scored",
                "depth + onward.depth AS depth",
            ),
        )
        levels.append(stage(farther, "climb"))
    return levels


def _select_resolved_nodes(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("above IS NULL")


def _expand_paths(paths: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """A row per ``node`` of each path, with its ``steps`` up from the leaf. Each halving of the stride doubles them."""
    reached = paths.selectExpr("*", "leaf AS node", "0L AS steps")
    if paths.isEmpty():
        return reached
    for power, level in reversed(list(enumerate(levels[:-1]))):
        jumped = reached.join(
            level.select("tree", "node", "above").dropna(subset="above"),
            ["tree", "node"],
        )
        jumped = jumped.withColumns(
            {"node": F.col("above"), "steps": F.col("steps") + 2**power}
        )
        reached = stage(reached.unionByName(jumped.drop("above")), "paths")
    return reached


def _format_paths(
    contents: DataFrame,
    places: DataFrame,
    template: ChatTemplate,
    trained_roles: Collection[str],
) -> DataFrame:
    """Write each ``role`` and ``text`` of ``contents`` at the ``places`` of its node.

    The two meet in a window, not in a join, so that the shuffle which pairs them also gathers the paths.
    """
    together = contents.unionByName(places, allowMissingColumns=True).repartition(
        "tree"
    )
    paired = together.withColumn(
        "places", F.collect_list("place").over(Window.partitionBy("tree", "node"))
    )
    turns = paired.filter("place IS NULL").select(
        "tree", "role", "text", F.inline("places")
    )

    role = F.coalesce("role", F.lit(""))
    written = turns.withColumn("body", template.body(text_or_empty()))
    written = written.withColumn(
        "whole", F.concat(template.header(role), "body", F.lit(template.turn_end))
    )
    written = written.withColumn("body_bytes", F.octet_length("body")).drop("body")

    order = (F.desc("steps"), F.asc_nulls_last("role"), F.asc_nulls_last("text"))
    from_root = (
        Window.partitionBy("tree", "branch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = written.withColumn(
        "end",
        F.sum(F.octet_length("whole")).over(from_root)
        - len(template.turn_end.encode()),
    )
    span = F.struct((F.col("end") - F.col("body_bytes")).alias("start"), "end")
    formatted = placed.groupBy("tree", *_PATH_COLUMNS).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "whole")))["whole"], ""
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(role.isin(list(trained_roles)), span))
        ).alias("loss_spans"),
    )
    return formatted.selectExpr(
        "tree.conv_id",
        "branch",
        "leaf AS leaf_id",
        "double(path_score) AS score",
        "text",
        "loss_spans",
    )

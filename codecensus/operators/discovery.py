"""Recommendations for people who look for code to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codecensus.functions.repos import repo_list
from codecensus.operators import activity
from codecensus.operators.files import repo_file_flags
from codecensus.operators.graph import fork_clusters
from codecensus.operators.languages import primary_languages
from codecensus.session import checkpoint_root


def _first(rows: DataFrame, group: list[str], order: list, k: int, place: str = "place") -> DataFrame:
    """The first ``k`` rows of each group, numbered in ``place``; each task passes on ``k`` rows of a group at most."""
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(place, F.row_number().over(window)).where(F.col(place) <= k)


def projects_to_study(
    langs: DataFrame, licenses: DataFrame, files: DataFrame, commits: DataFrame, as_of: int = activity.DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """Per primary language, the ``k`` documented and active repositories with the most authors.

    Of a family of forks only the best placed repository is named.  Returns
    ``(language, rank, repo_name, license, authors, commits, last_commit)``.
    """
    documented = repo_file_flags(files).where("readme_rows > 0").select("repo_name")
    # A repository has a recent commit if its last one is recent.
    active = activity.repo_activity_summary(commits).where(F.col("last_commit") > activity.cutoff(as_of))
    found = primary_languages(langs).join(active, "repo_name").join(documented, "repo_name", "left_semi")
    found = found.join(fork_clusters(commits), "repo_name")
    merit = F.struct((-F.col("authors")).alias("authors"), (-F.col("commits")).alias("commits"), "repo_name", "last_commit")
    families = found.groupBy("language", "cluster").agg(F.min(merit).alias("best")).select("language", "best.*")
    best = _first(families, ["language"], ["authors", "commits", "repo_name"], k, "rank")
    recorded = licenses.groupBy("repo_name").agg(F.max("license").alias("license"))
    return best.join(recorded, "repo_name", "left").select(
        "language", "rank", "repo_name", "license", (-F.col("authors")).alias("authors"), (-F.col("commits")).alias("commits"), "last_commit"
    )


def _leaders(rows: DataFrame, group: list[str], k: int) -> DataFrame:
    """Enough small repositories of each group to find its ``k`` smallest outside any one family."""
    order = ["size", "repo"]
    return _first(_first(rows, [*group, "cluster"], order, k), group, order, 2 * k).drop("place")


def _crowd_candidates(repos: DataFrame, k: int) -> DataFrame:
    """Pairs of repositories that may be among the ``k`` most similar by the crowded authors they share.

    Of the repositories that share a given number of these authors with
    another, those with the fewest authors are the most similar to it.  So a
    few leaders stand for all repositories with the same crowded authors.
    """
    crowded = repos.where(F.size("crowds") > 0)
    sets = crowded.select("crowds").distinct().select("crowds", F.explode("crowds").alias("author"))
    others = sets.select(F.col("crowds").alias("other_crowds"), "author")
    common = sets.join(others, "author").groupBy("crowds", "other_crowds").agg(F.count(F.lit(1)).alias("shared"))
    leaders = _leaders(crowded, ["crowds"], k).withColumnRenamed("crowds", "other_crowds")
    leaders = _leaders(common.join(leaders, "other_crowds").drop("other_crowds"), ["crowds", "shared"], k)
    leaders = leaders.select("crowds", "shared", F.col("repo").alias("other"), F.col("cluster").alias("other_cluster"), F.col("size").alias("other_size"))
    pairs = crowded.join(leaders, "crowds").where("cluster != other_cluster")
    return pairs.select("repo", "other", "shared", (F.col("size") + F.col("other_size")).alias("sizes"))


def related_repositories(commits: DataFrame, k: int = 5, crowd: int = 1000, block: int = 1 << 14) -> DataFrame:
    """The ``k`` repositories whose authors overlap most with those of each repository, forks left out.

    The overlap is the number of shared authors divided by that of the authors
    of either.  Returns ``(repo_name, rank, related_repo, shared_authors,
    similarity)``; ties go to more shared authors, then to the smaller name.

    Repositories are paired through authors of at most ``crowd`` repositories.
    Authors of more, such as bots, never pair all of theirs: see
    ``_crowd_candidates``, which loses none of the ``k`` best.

    Repositories are numbered by their authors and name, so of those that share
    equally many authors with another, the smallest numbers are the most
    similar.  Each task counts the pairs of its repositories and passes on only
    these; the pairs of a repository of over ``block`` authors are divided.
    """
    checkpoint_root(commits.sparkSession)
    pairs = commits.select(activity.author().alias("author"), F.explode(repo_list("repo_name")).alias("repo"))
    pairs = pairs.where("author is not null").distinct().join(fork_clusters(commits).toDF("repo", "cluster"), "repo").checkpoint()
    # Stored, so that the join shuffles both sides and can split the rows of a busy author.
    authors = pairs.groupBy("author").agg(F.count(F.lit(1)).alias("n")).withColumn("crowded", F.col("n") > crowd).checkpoint()
    crowds = F.array_sort(F.collect_list(F.when(F.col("crowded"), F.col("author")))).alias("crowds")
    named = pairs.join(authors.where("crowded"), "author", "left").groupBy("repo", "cluster").agg(F.count(F.lit(1)).alias("size"), crowds)
    named = named.orderBy("size", "repo").withColumnsRenamed({"repo": "name", "cluster": "family"}).withColumn("repo", F.monotonically_increasing_id()).checkpoint()
    # Families and sets of crowded authors are numbered by their first repository.
    families = named.groupBy("family").agg(F.min("repo").alias("cluster"))
    sets = named.where(F.size("crowds") > 0).groupBy("crowds").agg(F.min("repo").alias("set"))
    repos = named.join(families, "family").join(sets, "crowds", "left").select("name", "repo", "cluster", "size", "crowds", F.coalesce("set", F.lit(-1)).alias("set")).checkpoint()

    quiet = pairs.join(authors.where("not crowded").select("author"), "author").select("author", F.col("repo").alias("name")).join(repos, "name")
    own = F.struct("repo", "cluster", "set", F.ceil(F.col("size") / block).alias("parts"))
    teams = quiet.groupBy("author").agg(F.collect_list(own).alias("all")).select("all", F.explode("all").alias("own"))
    teams = teams.select("all", "own.*").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    others = F.filter("all", lambda o: (o["cluster"] != F.col("cluster")) & (F.pmod(o["repo"], F.col("parts")) == F.col("part")))
    met = teams.select("repo", "part", others.alias("others")).where(F.size("others") > 0)
    # Two lists of numbers take far less room than one of records.
    met = met.select("repo", "part", F.col("others.repo").alias("other"), F.col("others.set").alias("set"))
    n_met = authors.where("not crowded").agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    met = met.repartition(8 + n_met // (1 << 20), "repo", "part").select("repo", "part", F.inline(F.arrays_zip("other", "set")))
    met = met.groupBy("repo", "part", "other", "set").agg(F.count(F.lit(1)).alias("n"))
    met = _first(met, ["repo", "part", "set", "n"], ["other"], k).select("repo", "other", "n")
    for side in ("repo", "other"):
        met = met.join(repos.select(F.col("repo").alias(side), F.col("size").alias(f"{side}_size"), F.col("crowds").alias(f"{side}_crowds")), side)
    shared = F.col("n") + F.size(F.array_intersect("repo_crowds", "other_crowds"))
    met = met.select("repo", "other", shared.alias("shared"), (F.col("repo_size") + F.col("other_size")).alias("sizes"))

    # A pair found both ways shares more than its crowded authors.
    found = met.union(_crowd_candidates(repos, k)).groupBy("repo", "other", "sizes").agg(F.max("shared").alias("shared"))
    found = found.withColumn("similarity", F.col("shared") / (F.col("sizes") - F.col("shared")))
    best = _first(found, ["repo"], [F.desc("similarity"), F.desc("shared"), "other"], k, "rank")
    best = best.join(repos.select("repo", F.col("name").alias("repo_name")), "repo").join(repos.select(F.col("repo").alias("other"), F.col("name").alias("related_repo")), "other")
    return best.select("repo_name", "rank", "related_repo", F.col("shared").alias("shared_authors"), "similarity")

"""Command-line entry point for the scoring workflows.

    python -m rarescore.cli undersampled-trees --train T --test S --work-dir W \\
        --multiplier 5 --rounds 20 --seed 42

(or ``spark-submit --py-files rarescore.zip rarescore/cli.py ...`` on a
cluster; only the driver needs the package, since every function that runs
on executors is either a Spark expression or a self-contained UDF).

``--train`` and ``--test`` are Parquet (or CSV with a header) exports; they are
read with the declared schema of the raw or pre-processed layout.  Every
output goes under ``--work-dir``: the prepared tables, the round samples and
the score files.  ``--resume`` restarts a stopped run of the deduplicated
workflow, keeping finished rounds.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rarescore.plans.codebook import codebook_forest
from rarescore.plans.trees import deduplicated_trees, undersampled_trees
from rarescore.sources.exports import PREP_FEATURES, RAW_FEATURES, export_schema, read_export


def _read(spark: SparkSession, path: str, features: list[str], labelled: bool):
    return read_export(spark, path, export_schema(features, labelled=labelled))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rarescore")
    sub = parser.add_subparsers(dest="workflow", required=True)
    for name, multiplier in (("undersampled-trees", 5.0), ("deduplicated-trees", 6.0), ("codebook-forest", 5.0)):
        p = sub.add_parser(name)
        p.add_argument("--train", required=True)
        p.add_argument("--test", required=True)
        p.add_argument("--work-dir", required=True)
        p.add_argument("--multiplier", type=float, default=multiplier)
        p.add_argument("--seed", type=int, default=42)
        if name != "codebook-forest":
            p.add_argument("--rounds", type=int, default=20)
        if name == "deduplicated-trees":
            p.add_argument("--resume", action="store_true")
            p.add_argument("--scores-dir", default=None)
        if name == "codebook-forest":
            p.add_argument("--pca-k", type=int, default=8)
            p.add_argument("--clusters", type=int, default=300)
            p.add_argument("--num-trees", type=int, default=10)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rarescore {args.workflow}").getOrCreate()
    if args.workflow == "undersampled-trees":
        train = _read(spark, args.train, PREP_FEATURES, True)
        test = _read(spark, args.test, PREP_FEATURES, False)
        res = undersampled_trees(spark, train, test, args.work_dir, args.multiplier, args.rounds, args.seed)
        print(f"wrote rounds {res.rounds_written} under {res.scores_dir}")
    elif args.workflow == "deduplicated-trees":
        train = _read(spark, args.train, RAW_FEATURES, True)
        test = _read(spark, args.test, RAW_FEATURES, False)
        res = deduplicated_trees(
            spark, train, test, args.work_dir, args.multiplier, args.rounds, args.seed,
            scores_dir=args.scores_dir, resume=args.resume,
        )
        print(f"wrote rounds {res.rounds_written} under {res.scores_dir}")
    else:
        train = _read(spark, args.train, RAW_FEATURES, True)
        test = _read(spark, args.test, RAW_FEATURES, False)
        res = codebook_forest(
            spark, train, test, args.work_dir, args.pca_k, args.clusters, args.multiplier, args.num_trees, args.seed
        )
        print(f"wrote {res.scores_path}")


if __name__ == "__main__":
    main()

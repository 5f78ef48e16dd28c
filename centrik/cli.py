"""Command-line entry points.

    python -m centrik.cli kmeans --data DIR [--dataset NAME] --k 3 --max-iter 10 \\
        --init random|weighted --seed 42 --out DIR
    python -m centrik.cli cluster-files --path PATH [--files 'part-*'] --k 3 --max-iter 10 --out DIR
    python -m centrik.cli experiments --path PATH [--files 'part-*'] --k 3 --max-iter 10 --out DIR
    python -m centrik.cli ingest --data DIR --out DIR
    python -m centrik.cli generate --data DIR --out DIR [--noisy]
    python -m centrik.cli generate-set --name NAME --n 1000 --k 3 --dim 2 --std 10 --out DIR
    python -m centrik.cli train-traffic --train PATH --test PATH --out DIR
    python -m centrik.cli merge-connections --source PATH --table DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from centrik.operators import generate as gen
from centrik.plans import connections, generated, point_sets, text_files, traffic_classifier
from centrik.session import build_session


def kmeans(spark: SparkSession, a: argparse.Namespace) -> None:
    point_sets.kmeans_job(spark, a.data, a.init, a.dataset, a.k, a.max_iter, a.seed, a.out).show(truncate=False)


def cluster_files(spark: SparkSession, a: argparse.Namespace) -> None:
    text_files.cluster_path(spark, a.path, a.k, a.max_iter, a.files, a.seed, a.out).show(truncate=False)


def experiments(spark: SparkSession, a: argparse.Namespace) -> None:
    text_files.path_experiments(spark, a.path, a.k, a.max_iter, a.files, a.seed, out_dir=a.out).show(50, truncate=False)


def ingest(spark: SparkSession, a: argparse.Namespace) -> None:
    point_sets.ingest(spark, point_sets.point_lines(spark, a.data), a.out)
    spark.read.parquet(f"{a.out}/profile").show(truncate=False)


def generate(spark: SparkSession, a: argparse.Namespace) -> None:
    chosen = gen.valid_specs(generated.specs(spark, a.data)).where(
        (F.col("noise_ratio") > 0) if a.noisy else (F.col("noise_ratio") == 0)
    )
    points = gen.noisy_points(chosen) if a.noisy else gen.gaussian_points(chosen).drop("centre")
    generated.write_spec_folders(points, chosen.select("spec_id", "name"), a.out)


def generate_set(spark: SparkSession, a: argparse.Namespace) -> None:
    print(generated.generate_set(spark, a.name, a.n, a.k, a.dim, a.std, a.out, a.seed))


def train_traffic(spark: SparkSession, a: argparse.Namespace) -> None:
    traffic_classifier.classify_csv_traffic(spark, a.train, a.test, a.out).show(100, truncate=False)


def merge_connections(spark: SparkSession, a: argparse.Namespace) -> None:
    print(connections.merge_feed(spark, a.table, a.source))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="centrik")
    parser.add_argument("--master")
    sub = parser.add_subparsers(required=True)

    def command(name: str, run, text: str, *required: str) -> argparse.ArgumentParser:
        c = sub.add_parser(name, help=text)
        c.set_defaults(run=run)
        for option in required:
            c.add_argument(option, required=True)
        return c

    def fit_options(c: argparse.ArgumentParser) -> None:
        c.add_argument("--k", type=int, default=3)
        c.add_argument("--max-iter", type=int, default=10)
        c.add_argument("--seed", type=int, default=42)

    c = command("kmeans", kmeans, "cluster one point data set of a table", "--data", "--out")
    fit_options(c)
    c.add_argument("--dataset")
    c.add_argument("--init", choices=["random", "weighted"], default="random")
    for name, run, text in (
        ("cluster-files", cluster_files, "cluster headerless text files"),
        ("experiments", experiments, "restarts and warm starts on headerless text files"),
    ):
        c = command(name, run, text, "--path", "--out")
        fit_options(c)
        c.add_argument("--files", help="file name pattern, looked for in all folders below the path")
    command("ingest", ingest, "parse, validate and number all point files", "--data", "--out")
    c = command("generate", generate, "draw synthetic cluster sets from gen_specs", "--data", "--out")
    c.add_argument("--noisy", action="store_true")
    c = command("generate-set", generate_set, "draw one clustered point set", "--name", "--out")
    c.add_argument("--n", type=int, required=True)
    c.add_argument("--k", type=int, required=True)
    c.add_argument("--dim", type=int, required=True)
    c.add_argument("--std", type=float, required=True)
    c.add_argument("--seed", type=int, default=42)
    command("train-traffic", train_traffic, "learn normal traffic from record files", "--train", "--test", "--out")
    command("merge-connections", merge_connections, "upsert delivered connection files", "--source", "--table")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(master=args.master), args)


if __name__ == "__main__":
    main()

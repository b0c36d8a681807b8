"""Argument definitions shared by the CLI commands."""

from datetime import date, datetime, timedelta

from moodmill.functions.draws import DEFAULT_SEED
from moodmill.functions.labels import LABELS
from moodmill.jobs.ingest import DAYS_BACK
from moodmill.operators.classifier import DEFAULT_VERSION
from moodmill.operators.comments import TRAIN_FRACTION
from moodmill.operators.features import N_BUCKETS
from moodmill.operators.listing import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from moodmill.operators.routing import MIN_PRECISION
from moodmill.operators.versions import F1_TARGET
from moodmill.operators.words import CLOUD_SIZE
from moodmill.plans.catalog import all_queries
from moodmill.streaming.runner import DEFAULT_INTERVAL


def _path_argument(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _flag_argument(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


ARGUMENTS = {
    "--raw": _path_argument("CSV files of labelled comments"),
    "--bronze": _path_argument("the bronze table"),
    "--models": _path_argument("the folder of model versions"),
    "--metrics": _path_argument(
        "the JSON file for the run's metrics; for retrain, a folder with one for each version"
    ),
    "--store": _path_argument("the predictions table"),
    "--pipeline": _path_argument("a saved MLlib pipeline"),
    "--input": {"dest": "location", "metavar": "PATH", "help": "the files to read"},
    "--target": {
        "dest": "location",
        "metavar": "PATH",
        "help": "the folder to add files to",
    },
    "--using": {
        "default": "parquet",
        "metavar": "FORMAT",
        "help": "a Spark data source (default: %(default)s)",
    },
    "--option": {
        "type": _parse_key_value,
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "an option of that source",
    },
    "--id-column": {
        "default": "storage_id",
        "help": "the column with the storage ids (default: %(default)s)",
    },
    "--output": _path_argument("where to write"),
    "--data": _path_argument("a data folder with the input tables"),
    "--source": _path_argument("a folder that files arrive in, or socket://host:port"),
    "--checkpoint": _path_argument("where the stream keeps its progress"),
    "--format": {
        "choices": ("parquet", "json", "text"),
        "default": "parquet",
        "help": "the arriving files' format",
    },
    "--interval": {
        "default": DEFAULT_INTERVAL,
        "help": "time between micro-batches (default: %(default)s)",
    },
    "--catch-up": _flag_argument("take in what has arrived, then stop"),
    "--max-bytes": {"metavar": "N", "help": "the most input per micro-batch"},
    "--horizon": {
        "type": _parse_hours,
        "metavar": "HOURS",
        "help": "how long line ids are remembered (default: for ever)",
    },
    "--once-per-id": _flag_argument("store a line once even if the feed repeats it"),
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "fixes the random draws (default: %(default)s)",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the end of the ingestion times' span (default: now)",
    },
    "--days-back": {
        "type": int,
        "default": DAYS_BACK,
        "help": "the length of that span",
    },
    "--strict": _flag_argument("fail on an unknown label"),
    "--version": {
        "help": f"the model version (default: the one in service, or {DEFAULT_VERSION} for a new one)"
    },
    "--candidate": {
        "required": True,
        "metavar": "VERSION",
        "help": "the version to put in service",
    },
    "--f1-target": {
        "type": float,
        "default": F1_TARGET,
        "help": "the least F1 to release (default: %(default)s)",
    },
    "--share": {
        "type": float,
        "default": MIN_PRECISION,
        "help": "how often accepted predictions must be right",
    },
    "--archive": _path_argument("the table of archived predictions"),
    "--with-archive": {
        "metavar": "PATH",
        "help": "an archive whose documents count too",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
        "help": "the first day kept",
    },
    "--withdrawn": {
        "required": True,
        "metavar": "VERSION",
        "help": "the version that is no longer trusted",
    },
    "--stop-words": {
        "metavar": "PATH",
        "help": "a stop-word table (default: Spark's English and Spanish lists)",
    },
    "--fold-accents": _flag_argument("keep the base letter of accented letters"),
    "--buckets": {
        "type": int,
        "default": N_BUCKETS,
        "help": "how many hash buckets (default: %(default)s)",
    },
    "--labels": {
        "nargs": "+",
        "type": str.lower,
        "default": LABELS,
        "help": "the classes to learn",
    },
    "--smoothing": {
        "type": float,
        "default": 1.0,
        "help": "what is added to every count (default: %(default)s)",
    },
    "--train-fraction": {
        "type": float,
        "default": TRAIN_FRACTION,
        "help": "the rest is held out for testing",
    },
    "--from": {
        "dest": "first_day",
        "metavar": "YYYY-MM-DD",
        "help": "the first UTC day",
    },
    "--to": {
        "dest": "last_day",
        "metavar": "YYYY-MM-DD",
        "help": "the last UTC day, included",
    },
    "--sentiment": {"help": "list only this predicted class"},
    "--limit": {
        "type": int,
        "default": DEFAULT_PAGE_SIZE,
        "help": f"the page size, at most {MAX_PAGE_SIZE}",
    },
    "--cursor": {"help": "the next_cursor of the page before"},
    "--words": {
        "type": int,
        "default": CLOUD_SIZE,
        "help": "how many words (default: %(default)s)",
    },
    "predicted_class": {"help": "the class whose words are counted"},
    "text": {"nargs": "+", "help": "a text to score"},
    "panel": {
        "choices": ("stats", "closed-days", "words", "latest"),
        "help": "the table to keep",
    },
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of those described below",
    },
}

# Groups of related arguments.
MODEL_ARGS = ("--models", "--version")
FEATURIZER_ARGS = ("--stop-words", "--fold-accents", "--buckets")
TRAINING_ARGS = ("--labels", "--smoothing", "--train-fraction", "--seed")
DAY_RANGE_ARGS = ("--from", "--to")
STREAM_ARGS = ("--checkpoint", "--interval", "--catch-up")
FEED_ARGS = ("--source", "--format", "--max-bytes")
INPUT_ARGS = ("--input", "--using", "--option")

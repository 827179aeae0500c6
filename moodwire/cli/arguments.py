"""Shared CLI argument groups and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import SparkSession

from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.functions.sentiment import CLASSES, VERY_NEGATIVE
from moodwire.learning.sentence_model import LearnedScorer
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.scorers import LexiconScorer, PythonModelScorer, WordModelScorer
from moodwire.sources.lexicons import english_lexicon, read_lexicon
from moodwire.sources.tables import read_table_at
from moodwire.sources.topics import Topic, open_topic

ArgumentGroup = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], None]

TOPIC_HELP = "kafka://servers/name, or a folder that stands in for a topic"
LEXICON_HELP = "(word, weight) as Parquet or a tab-separated file"


class CommandRegistry:
    """Decorator that registers a function as a subcommand, along with its argument groups."""

    def __init__(self) -> None:
        self.listed: list[tuple[CommandHandler, tuple[ArgumentGroup, ...]]] = []

    def __call__(
        self, *groups: ArgumentGroup
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self.listed.append((handler, groups))
            return handler

        return register


def argument(flag: str, help_text: str, **kwargs: Any) -> ArgumentGroup:
    """Create a group containing a single argument."""
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def required_argument(flag: str, help_text: str) -> ArgumentGroup:
    """Create a group containing a single required argument."""
    return argument(flag, help_text, required=True)


def count(flag: str, help_text: str, default: int | None = None) -> ArgumentGroup:
    """Create a group containing a single positive integer argument."""
    return argument(
        flag, help_text, type=_parse_positive_int, default=default, metavar="N"
    )


def minutes_argument(flag: str, help_text: str, default: timedelta) -> ArgumentGroup:
    """Create a group containing a single duration argument, given in minutes."""

    def duration(text: str) -> timedelta:
        return timedelta(minutes=_parse_positive_int(text))

    return argument(
        flag, f"{help_text} ({default})", type=duration, default=default, metavar="MIN"
    )


def _key_value_argument(flag: str, help_text: str) -> ArgumentGroup:
    def setting(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    kwargs = {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    return argument(flag, help_text, **kwargs)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError("expected a whole number above 0")
    return int(text)


def _parse_keywords(text: str) -> Keywords:
    try:
        return Keywords(tuple(text.split(",")))
    except ValueError as exc:
        raise ArgumentTypeError(exc) from None


spark_conf_arg = _key_value_argument("--conf", "a Spark setting")
kafka_options_arg = _key_value_argument(
    "--kafka-option", "an option of the Kafka connector"
)
output_arg = required_argument("--output", "folder for the results and any progress")
keywords_arg = argument(
    "--keywords",
    "comma-separated labels in order of precedence; the last is the fallback",
    type=_parse_keywords,
    default=DEFAULT_KEYWORDS,
)


def table_argument(name: str, flag: str = "--source") -> ArgumentGroup:
    """Create a required argument for the path to Parquet data with a declared table's schema."""
    return required_argument(flag, f"Parquet file or folder of {name}")


def from_topic(parser: ArgumentParser) -> None:
    """Add the source topic and Kafka option arguments."""
    required_argument("--source", TOPIC_HELP)(parser)
    kafka_options_arg(parser)


def scoring(parser: ArgumentParser) -> None:
    """Add the arguments used by ``build_classifier``."""
    scorer_group = parser.add_mutually_exclusive_group()
    scorer_group.add_argument(
        "--lexicon", help=f"{LEXICON_HELP}; by default one for English"
    )
    scorer_group.add_argument("--word-model", help="Parquet table (token, w0, ..., w4)")
    scorer_group.add_argument(
        "--learned-model", help="folder that the train command wrote"
    )
    scorer_group.add_argument(
        "--python-model", help="module:function that loads a model of your own"
    )
    keywords_arg(parser)
    help_text = "class of a text without sentences"
    argument(
        "--empty-class", help_text, type=int, choices=CLASSES, default=VERY_NEGATIVE
    )(parser)


def build_classifier(spark: SparkSession, args: Namespace) -> PostClassifier:
    """Build a classifier from the ``scoring`` arguments."""
    if args.lexicon:
        scorer = LexiconScorer(read_lexicon(spark, args.lexicon))
    elif args.word_model:
        scorer = WordModelScorer(read_table_at(spark, args.word_model, "model_weights"))
    elif args.learned_model:
        scorer = LearnedScorer(spark, args.learned_model)
    elif args.python_model:
        scorer = PythonModelScorer(resolve_name(args.python_model))
    else:
        scorer = LexiconScorer(english_lexicon(spark))
    return PostClassifier(scorer, args.keywords, args.empty_class)


def topic_at(args: Namespace, address: str) -> Topic:
    """Open a topic with the Kafka options from the command line."""
    return open_topic(address, dict(args.kafka_option))

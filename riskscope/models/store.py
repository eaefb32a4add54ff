"""Save models with their preprocessing and a checksum, and verify the checksum on load.

A model folder contains ``sha256.txt`` and ``files/``, which holds ``model.json`` and any MLlib data.
"""

import hashlib
import json
import platform
from dataclasses import asdict, dataclass
from importlib.metadata import version

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from riskscope import __version__
from riskscope.errors import ChecksumError, SettingsError
from riskscope.models.boosting import BoostedTrees
from riskscope.models.encoder import Encoder
from riskscope.models.forest import ForestModel
from riskscope.models.linear import LogisticModel, PrevalenceModel
from riskscope.models.training import Model
from riskscope.schema import TEXT_FEATURES
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources import storage
from riskscope.sources.tables import read_table

_MODEL_CLASSES = {
    model_cls.family: model_cls
    for model_cls in (PrevalenceModel, LogisticModel, ForestModel, BoostedTrees)
}


@dataclass(frozen=True)
class ServingConfig:
    """Serving configuration for a locked model, saved with it and covered by the same checksum."""

    lock_model_id: int | None
    operating_threshold: float
    features: list[str]


def save_model(
    spark: SparkSession,
    model: Model,
    folder: str,
    serving_config: ServingConfig | None = None,
) -> str:
    """Write the model and return its checksum. The checksum is written last."""
    files_dir = storage.join(folder, "files")
    document = {"family": model.family, **model.dump(spark, files_dir)}
    if serving_config:
        document["terms"] = asdict(serving_config)
    storage.write_text(
        spark, storage.join(files_dir, "model.json"), json.dumps(document)
    )
    digest = compute_checksum(spark, files_dir)
    storage.write_text(spark, storage.join(folder, "sha256.txt"), digest)
    return digest


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a saved model. Raises ``ChecksumError`` if a file was changed, added or removed."""
    return load_with_serving_config(spark, folder)[0]


def load_with_serving_config(
    spark: SparkSession, folder: str
) -> tuple[Model, ServingConfig | None]:
    """Like :func:`load_model`, but also return the serving config, or ``None`` if none was saved."""
    files_dir = storage.join(folder, "files")
    try:
        checksum_matches = read_checksum(spark, folder) == compute_checksum(
            spark, files_dir
        )
    except Py4JJavaError as exc:
        # Some file systems verify their own checksums and fail when reading a modified file.
        raise ChecksumError(f"the model in {folder} cannot be verified") from exc
    if not checksum_matches:
        raise ChecksumError(f"the model in {folder} does not match its checksum")
    document = json.loads(
        storage.read_text(spark, storage.join(files_dir, "model.json"))
    )
    serving_config = ServingConfig(**document["terms"]) if "terms" in document else None
    return (
        _MODEL_CLASSES[document["family"]].restore(spark, files_dir, document),
        serving_config,
    )


def read_checksum(spark: SparkSession, folder: str) -> str:
    """Read the checksum saved with a model."""
    path = storage.join(folder, "sha256.txt")
    if not storage.exists(spark, path):
        raise ChecksumError(f"{folder} holds no checksum, so no completely saved model")
    return storage.read_text(spark, path).strip()


def compute_checksum(spark: SparkSession, folder: str) -> str:
    """Return the SHA-256 of a manifest listing each file's SHA-256 and name, sorted by name."""
    file_digests = sorted(storage.file_digests(spark, folder).items())
    manifest = "".join(f"{digest}  {name}\n" for name, digest in file_digests)
    return hashlib.sha256(manifest.encode("utf-8")).hexdigest()


def load_serving_model_and_threshold(
    spark: SparkSession, data_dir: str, model_dir: str | None, settings: Settings
) -> tuple[Model, float]:
    """Load the serving model and its operating threshold.

    The model is read from ``model_dir`` if given, otherwise from the slot and tree tables. The
    threshold saved with the model is used if there is one and ``threshold_source`` is ``"model"``;
    otherwise the threshold comes from ``settings``.
    """
    if model_dir:
        model, serving_config = load_with_serving_config(spark, model_dir)
        use_model_threshold = serving_config and settings.threshold_source == "model"
        return (
            model,
            (serving_config if use_model_threshold else settings).operating_threshold,
        )
    slots_df, nodes_df = (
        read_table(spark, data_dir, name) for name in ("feature_slots", "saved_trees")
    )
    encoder = Encoder.from_table(slots_df, TEXT_FEATURES, settings)
    return (
        BoostedTrees.from_table(nodes_df, encoder, settings),
        settings.operating_threshold,
    )


def load_serving_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> Model:
    """Like :func:`load_serving_model_and_threshold`, but return only the model."""
    return load_serving_model_and_threshold(spark, data_dir, model_dir, settings)[0]


def load_serving_trees(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> BoostedTrees:
    """Like :func:`load_serving_model`, but require boosted trees, for jobs that inspect them."""
    model = load_serving_model(spark, data_dir, model_dir, settings)
    if not isinstance(model, BoostedTrees):
        raise SettingsError(
            f"this job needs a boosting model, not a {model.family} one"
        )
    return model


def software_versions(spark: SparkSession) -> dict[str, str]:
    """Return the software versions used to produce a result."""
    return {
        "riskscope": __version__,
        "spark": spark.version,
        "python": platform.python_version(),
        "numpy": version("numpy"),
        "pyarrow": version("pyarrow"),
    }

"""Persistence for fitted models."""

from pyspark.ml import Model

from veilframe.sources.versions import VersionedDirectory


def save_and_reload(model: Model, model_dir: VersionedDirectory) -> Model:
    """Save and reload the model. Reloading drops the training summary, which breaks task serialization."""
    path = model_dir.next_path()
    model.save(path)
    model_dir.finish(path)
    return type(model).load(path)

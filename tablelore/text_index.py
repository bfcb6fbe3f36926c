"""A vector index for text search over a store's objects, kept in sync with the store."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import repartition_to_cores, checkpoint_to_shared_dir, reread
from tablelore.description_format import COLUMNS, Collection
from tablelore.operators import store_search
from tablelore.operators.text_space import TextSpace, hash_words
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables


@dataclass(frozen=True)
class TextIndex:
    """An index stored in a folder's ``<collection>_vectors`` and ``<collection>_space`` tables.

    Each collection in ``store`` has its own embedding space. Its vectors are not comparable with
    the objects' stored ``embedding``.
    """

    folder: OutputFolder
    store: Tables
    collection: Collection

    @property
    def _vectors(self) -> str:
        return f"{self.collection.table}_vectors"

    @property
    def _space(self) -> str:
        return f"{self.collection.table}_space"

    def objects(self) -> DataFrame:
        """Return the collection's objects, with their text vector as ``embedding``."""
        vectors = self.folder.read(self._vectors).selectExpr(
            "object_id", "text_vector embedding"
        )
        objects = self.store.or_empty(self.collection.table).drop("embedding")
        return objects.join(vectors, "object_id")

    def embed(
        self, df: DataFrame, text: Column, title: Column | None = None
    ) -> DataFrame:
        """Add an ``embedding`` column for ``text``, in the same space as the indexed objects."""
        tokenized = df.drop("embedding").withColumn("words", hash_words(text, title))
        return reread(self._saved_space().embed(tokenized, "embedding"))

    def rebuilt(self) -> "TextIndex":
        """Refit the embedding space on all objects and recompute their vectors."""
        tokenized = self._words(self._texts())
        space = TextSpace.fit(tokenized)
        self.folder.commit(
            {
                self._vectors: TableChange(
                    space.embed(tokenized), ["object_id"], replaces_all=True
                ),
                self._space: TableChange(
                    space.to_frame(self.folder.spark), replaces_all=True
                ),
            }
        )
        return self

    def updated(self) -> "TextIndex":
        """Upsert vectors for new objects and those whose text has changed, using the saved space.

        Falls back to a full rebuild if the saved space is missing or has an empty vocabulary.
        """
        if self._space not in self.folder or self.folder.read(self._space).isEmpty():
            return self.rebuilt()
        pending = self.folder.unwritten(
            self._vectors, self._texts(), ["object_id", "digest"]
        )
        if not (pending := self._words(pending)).isEmpty():
            self.folder.upsert(
                self._vectors, self._saved_space().embed(pending), ["object_id"]
            )
        return self

    def _saved_space(self) -> TextSpace:
        return TextSpace.from_frame(self.folder.read(self._space))

    def _texts(self) -> DataFrame:
        if self.collection is COLUMNS:
            text = store_search.column_text()
            title = F.col("business_name")
        else:
            text = store_search.dataset_text()
            title = F.lit("")
        return self.store.or_empty(self.collection.table).select(
            "object_id",
            F.xxhash64(text, title).alias("digest"),
            text.alias("text"),
            title.alias("title"),
        )

    @staticmethod
    def _words(texts: DataFrame) -> DataFrame:
        word_hashes = hash_words(F.col("text"), F.col("title"))
        return checkpoint_to_shared_dir(
            repartition_to_cores(texts)
            .withColumn("words", word_hashes)
            .drop("text", "title")
        )

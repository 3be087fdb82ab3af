"""The model's five face attribute heads, and their encodings in labels, logits and predictions."""

from typing import NamedTuple


class Head(NamedTuple):
    """A model output head: binary (a flag) with one logit, or multiclass with one logit per class."""

    name: str
    start: int
    width: int
    published_as: str
    published_reversed: bool = False

    @property
    def is_flag(self) -> bool:
        return self.width == 1

    @property
    def n_classes(self) -> int:
        return max(self.width, 2)

    @property
    def span(self) -> slice:
        """The head's slice of the eleven labels or logits."""
        return slice(self.start, self.start + self.width)


# The eleven binary labels, in the same order as the logits: beard, moustache, glasses;
# long, short, bald; blond, light brown, red, dark brown, grey or blue.
LABELS = (
    "barbe",
    "moustache",
    "lunette",
    "longs",
    "court",
    "chauve",
    "blonds",
    "chatains",
    "roux",
    "brun",
    "gris_bleu",
)

# The model encodes hair length from long to bald; prediction files encode it from bald to long.
HEADS = (
    Head("barbe", 0, 1, "barbe"),
    Head("moustache", 1, 1, "moustache"),
    Head("lunettes", 2, 1, "lunettes"),
    Head("taille", 3, 3, "taille_cheveux", published_reversed=True),
    Head("couleur", 6, 5, "couleur_cheveux"),
)

HEAD_NAMES = tuple(head.name for head in HEADS)
FLAGS = tuple(head.name for head in HEADS if head.is_flag)
CLASS_HEADS = tuple(head for head in HEADS if not head.is_flag)
PREDICTION_VALUES = tuple(head.published_as for head in HEADS)

# Catalog names for the flags and hair classes. Hair classes are indexed by their published code.
CATALOG_FLAGS = {"beard": "barbe", "mustache": "moustache", "glasses": "lunettes"}
HAIR_LENGTHS = ("bald", "short", "long")
HAIR_COLORS = ("blond", "lightBrown", "red", "darkBrown", "grayBlue")

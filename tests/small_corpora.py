"""Synthetic corpora small enough to verify by hand."""

BASE_COUNTS = {
    "ילד": 10,
    "קטן": 6,
    "טוב": 8,
    "ספר": 4,
    "חדש": 2,
    "ילד קטן": 4,
    "ילד טוב": 3,
    "קטן טוב": 2,
    "ספר טוב": 1,
    "טוב חדש": 1,
    "קטן חדש": 1,
    "ילד קטן טוב": 2,
    "ילד קטן חדש": 1,
    "ספר טוב חדש": 1,
    "ילד טוב חדש": 1,
}

BASE_MODEL = {
    "ילד טוב חדש": 0.247933899,
    "ילד קטן טוב": 0.439269048,
    "ילד קטן חדש": 0.205269948,
    "ספר טוב חדש": 0.667058704,
}

# Both trigrams have identical counts at every order, so their probabilities tie.
TIED_COUNTS = {
    "ילד": 10,
    "קטן": 10,
    "טוב": 5,
    "חדש": 5,
    "ספר": 10,
    "ילד קטן": 4,
    "קטן טוב": 2,
    "קטן חדש": 2,
    "ילד קטן טוב": 1,
    "ילד קטן חדש": 1,
}

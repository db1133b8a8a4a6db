"""The current unified view computed row by row in Python."""

from feedmerge.plans.unified import conformed
from feedmerge.schemas import UNIFIED_COLUMNS
from tests.compare import _norm

DELIVERY = ["delivered_at", "source_file", "record_no"]


def current_view(feeds, clusters=None):
    """The latest row of every feed and film merged; ``clusters`` maps film keys to others."""
    films = {}
    for name, df in conformed(feeds, keep=DELIVERY).items():
        for row in df.collect():
            key = (row.unified_title, row.year)
            key = (clusters or {}).get(key, key)
            order = tuple(row[c] for c in DELIVERY)
            film = films.setdefault(key if None not in key else (*key, name, *order), {})
            if name not in film or film[name][0] < order:
                film[name] = order, row.asDict()
    out = []
    for key, film in films.items():
        values = {}
        for _, row in film.values():
            values |= row
        values["unified_title"], values["year"] = key[:2]
        gross = values.get("domestic_gross_p3")
        values["domestic_gross"] = values.get("domestic_gross_p2") if gross is None else gross
        if (values["year"] or 0) >= 1888 and (values.get("production_budget") or 0) >= 0:
            out.append(tuple(_norm(values.get(c)) for c in UNIFIED_COLUMNS))
    return out

"""Edits of fields inside nested events: rename, replace, add, convert and remove.

An event's fields are held as a tree of column expressions while the edits are
applied, so however many there are, each event is built once, in one projection.
Null fields count as missing, event by event.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


@dataclass
class Leaf:
    """A field's value; ``items`` if it is a list, and ``added`` its values as variants if some were added."""

    value: Column
    items: bool = False
    added: Column | None = None

    def present(self) -> Column:
        return self.value.isNotNull()

    def shown(self) -> Column:
        return self.value

    def elements(self) -> Column:
        """The value as a list, without elements if it is missing."""
        if self.added is not None:
            return self.added
        if self.items:
            return F.coalesce(F.transform(self.value, lambda x: x.cast("variant")), F.array().cast("array<variant>"))
        return F.array_compact(F.array(self.value.cast("variant")))


class Tree(dict[str, "Tree | Leaf"]):
    """An object's fields by name."""

    def present(self) -> Column:
        return reduce(Column.__or__, (node.present() for node in self.values()), F.lit(False))

    def shown(self) -> Column:
        """The object, or null if no field of it is there."""
        return F.when(self.present(), F.struct(*[node.shown().alias(name) for name, node in self.items()])) if self else F.lit(None)

    def parent(self, path: str, create: bool = False) -> tuple[Tree, str]:
        """The object that holds the last field of ``path``, and that field's name."""
        *objects, name = path.split(".")
        tree = self
        for own in objects:
            if own not in tree:
                child = Tree()
                if create:
                    tree[own] = child
            else:
                child = tree[own]
            if not isinstance(child, Tree):
                raise ValueError(f"{own} in {path} is no object")
            tree = child
        return tree, name


Edit = Callable[[Tree], None]


def rename(old: str, new: str) -> Edit:
    """Move field ``old`` to ``new``, which it replaces where ``old`` is there; missing objects on the way are created."""
    def edit(event: Tree) -> None:
        source, name = event.parent(old)
        if name not in source:
            return
        node = source.pop(name)
        target, name = event.parent(new, create=True)
        if name in target:
            before = target[name]
            node = Leaf(F.coalesce(node.shown().cast("variant"), before.shown().cast("variant")))
        target[name] = node
    return edit


def replace(path: str, value: Callable[[Column], Column]) -> Edit:
    """Set a field to ``value`` of its old value."""
    def edit(event: Tree) -> None:
        tree, name = event.parent(path, create=True)
        old = tree[name].shown() if name in tree else F.lit(None)
        tree[name] = Leaf(value(old))
    return edit


def add(path: str, value: str | int | float | Column) -> Edit:
    """Add a value: a field that is there becomes a list of what it held and the new value."""
    def edit(event: Tree) -> None:
        tree, name = event.parent(path, create=True)
        new = (value if isinstance(value, Column) else F.lit(value)).cast("variant")
        if name not in tree:
            tree[name] = Leaf(new, added=F.array(new))
            return
        node = tree[name]
        old = node.elements() if isinstance(node, Leaf) else F.array_compact(F.array(node.shown().cast("variant")))
        both = F.concat(old, F.array(new))
        tree[name] = Leaf(F.when(node.present(), both.cast("variant")).otherwise(new), added=both)
    return edit


def convert(path: str, kind: str) -> Edit:
    """Cast a field; a value that doesn't fit goes missing."""
    def edit(event: Tree) -> None:
        tree, name = event.parent(path)
        if name in tree:
            tree[name] = Leaf(tree[name].shown().try_cast(kind))
    return edit


def remove(path: str) -> Edit:
    """Remove a field or a whole object."""
    def edit(event: Tree) -> None:
        tree, name = event.parent(path)
        tree.pop(name, None)
    return edit


def _fields(schema: StructType, of: Callable[[str], Column]) -> Tree:
    return Tree({f.name: _fields(f.dataType, of(f.name).getField) if isinstance(f.dataType, StructType)
                 else Leaf(of(f.name), isinstance(f.dataType, ArrayType)) for f in schema})


def edited_events(df: DataFrame, event: str, edits: Sequence[Edit]) -> Column:
    """The struct column ``event`` of ``df`` after ``edits``, in order, as JSON without null fields and empty objects.

    A field that a renamed one may replace, or that may have become a list,
    differs in type from event to event; further edits can't reach inside it.
    """
    tree = _fields(df.schema[event].dataType, F.col(event).getField)
    for edit in edits:
        edit(tree)
    return F.coalesce(F.to_json(tree.shown()), F.lit("{}")) if tree else F.lit("{}")

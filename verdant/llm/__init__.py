"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own general interface; ``queries``
applies them to the ``documents`` and ``conversations`` tables of a folder.
Nothing else in the library imports this subpackage.
"""

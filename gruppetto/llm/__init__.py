"""Preparing text for training language models.

Each module holds one operation on tables of documents, web pages or
conversations; ``queries`` applies them to stored tables.  Nothing else in the
package depends on this subpackage.
"""

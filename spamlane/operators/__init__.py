"""DataFrame operators of the classifier: row numbering, batching, email projection, features,
learners and evaluation."""

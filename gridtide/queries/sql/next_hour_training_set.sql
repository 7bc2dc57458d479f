SELECT * FROM labelled_examples

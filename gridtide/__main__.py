import sys

from gridtide.cli import main

sys.exit(main())

import sys

from sheetfeed.cli import main

sys.exit(main())

import sys

from tapewell.cli import main

sys.exit(main())

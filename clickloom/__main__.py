import sys

from clickloom.cli import main

sys.exit(main())

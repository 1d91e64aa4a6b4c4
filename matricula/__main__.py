import sys

from matricula.cli import main

sys.exit(main())

from tradepanel.cli import main

raise SystemExit(main())
